WITH hits AS (
    SELECT min(seq) AS seq, l.ram_size AS detached
    FROM calls JOIN attachments l USING (ram_id, disk_id)
    WHERE op = 'remove_ram_from_disk'
    GROUP BY ram_id, disk_id, l.ram_size
)
SELECT seq, ram_id, disk_id, if(detached IS NULL, 'NOT_EXISTS', 'OK') AS status,
       (total_ram - coalesce(sum(detached) OVER (PARTITION BY disk_id ORDER BY seq), 0))::BIGINT
           AS total_ram_after
FROM calls LEFT JOIN hits USING (seq) LEFT JOIN disk_totals USING (disk_id)
WHERE op = 'remove_ram_from_disk'
