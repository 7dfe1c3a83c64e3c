"""Catalog operations as DataFrame transformations, independent of storage paths."""
