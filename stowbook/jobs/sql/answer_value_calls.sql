SELECT call_id, op,
       CASE op WHEN 'average_photo_size' THEN coalesce(avg_size, 0) END AS mean_answer,
       CASE op WHEN 'total_ram' THEN coalesce(total_ram, 0)
               WHEN 'cost_for_description' THEN coalesce(total_cost, 0) END AS sum_answer,
       CASE WHEN op = 'company_exclusive' THEN coalesce(is_exclusive, false)
            WHEN op = 'disk_with_at_least' AND num >= 1 THEN coalesce(max_on_one_disk, 0) >= num
       END AS flag_answer
FROM questions
LEFT JOIN disk_totals USING (disk_id)
LEFT JOIN description_totals USING (description)
WHERE op IN ('average_photo_size', 'total_ram', 'cost_for_description', 'company_exclusive',
             'disk_with_at_least')
