SELECT description, total_cost FROM description_totals
