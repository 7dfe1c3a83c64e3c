"""Models trained on the catalog: photo sizes, disk prices, storage tiers and disk recommendations."""
