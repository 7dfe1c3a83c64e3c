WITH hits AS (
    SELECT disk_id, min(seq) AS seq FROM calls SEMI JOIN disks USING (disk_id)
    WHERE op = 'delete_disk' GROUP BY disk_id
)
SELECT c.seq, c.disk_id, if(h.seq IS NULL, 'NOT_EXISTS', 'OK') AS status,
       (SELECT count(*) FROM copies l WHERE l.disk_id = h.disk_id) AS photo_links_removed,
       (SELECT count(*) FROM attachments l WHERE l.disk_id = h.disk_id) AS ram_links_removed
FROM calls c LEFT JOIN hits h ON h.seq = c.seq
WHERE op = 'delete_disk'
