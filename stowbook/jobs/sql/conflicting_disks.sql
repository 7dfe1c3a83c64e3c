SELECT DISTINCT disk_a AS disk_id FROM conflicts
