WITH hits AS (
    SELECT ram_id, min(seq) AS seq FROM calls SEMI JOIN rams USING (ram_id)
    WHERE op = 'delete_ram' GROUP BY ram_id
)
SELECT c.seq, c.ram_id, if(h.seq IS NULL, 'NOT_EXISTS', 'OK') AS status,
       (SELECT count(*) FROM attachments l WHERE l.ram_id = h.ram_id) AS links_removed
FROM calls c LEFT JOIN hits h ON h.seq = c.seq
WHERE op = 'delete_ram'
