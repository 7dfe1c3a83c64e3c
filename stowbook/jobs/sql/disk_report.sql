SELECT disk_id, n_photos, stored_size, avg_size,
       stored_size / nullif(stored_size + free_space, 0) AS fill_ratio,
       stored_size * cost_per_byte AS storage_cost, total_ram, is_exclusive,
       disk_id IN (SELECT disk_a FROM conflicts) AS is_conflicting, n_fit
FROM disk_totals JOIN fit_counts USING (disk_id)
