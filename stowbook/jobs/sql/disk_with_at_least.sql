SELECT description, max_on_one_disk, max_on_one_disk >= 3 AS has_at_least FROM description_totals
