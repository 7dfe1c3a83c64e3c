WITH doomed AS (
    SELECT photo_id FROM photos
    WHERE photo_id IN (SELECT photo_id FROM calls WHERE op = 'delete_photo')
), credits AS (
    SELECT disk_id, free_space, sum(photo_size)::BIGINT AS returned
    FROM copies JOIN doomed USING (photo_id)
    GROUP BY ALL
    HAVING returned > 0
)
SELECT 'photos' AS table_name, 'removed' AS change_kind, photo_id, NULL AS disk_id,
       NULL AS free_space
FROM doomed
UNION ALL
SELECT 'photo_on_disk', 'removed', photo_id, disk_id, NULL FROM copies JOIN doomed USING (photo_id)
UNION ALL SELECT 'disks', 'removed', NULL, disk_id, free_space FROM credits
UNION ALL SELECT 'disks', 'added', NULL, disk_id, free_space + returned FROM credits
