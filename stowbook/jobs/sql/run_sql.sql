SELECT company, count(*) AS n_copies, count(DISTINCT disk_id) AS n_disks,
       sum(photo_size)::BIGINT AS total_size
FROM copies
WHERE description = 'keeper''s pick' AND photo_size >= 10000
GROUP BY company
