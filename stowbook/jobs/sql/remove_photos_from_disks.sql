WITH hits AS (
    SELECT min(seq) AS seq, l.photo_size AS returned
    FROM calls JOIN copies l USING (photo_id, disk_id)
    WHERE op = 'remove_photo_from_disk'
    GROUP BY photo_id, disk_id, l.photo_size
)
SELECT seq, photo_id, disk_id, if(returned IS NULL, 'NOT_EXISTS', 'OK') AS status,
       (d.free_space + coalesce(sum(returned) OVER (PARTITION BY disk_id ORDER BY seq), 0))::BIGINT
           AS free_space_after
FROM calls LEFT JOIN hits USING (seq) LEFT JOIN disks d USING (disk_id)
WHERE op = 'remove_photo_from_disk'
