WITH moves AS (SELECT * FROM judged_id_changes WHERE status = 'OK')
SELECT table_name, coalesce(r.new_id, l.record_id) AS record_id,
       coalesce(d.new_id, l.disk_id) AS disk_id,
       r.new_id IS NOT NULL OR d.new_id IS NOT NULL AS is_changed
FROM links l
LEFT JOIN moves r ON r.entity = l.entity AND r.old_id = l.record_id
LEFT JOIN moves d ON d.entity = 'disk' AND d.old_id = l.disk_id
