SELECT call_id, op, generate_subscripts(ids, 1)::INT AS pos, unnest(ids) AS answer_id
FROM (SELECT call_id, op, ids FROM questions JOIN fitting_lists USING (disk_id)
      WHERE op = 'photos_fitting_disk'
      UNION ALL
      SELECT call_id, op, ids FROM questions JOIN fitting_ram_lists USING (disk_id)
      WHERE op = 'photos_fitting_disk_and_ram'
      UNION ALL
      SELECT call_id, op, ids FROM questions JOIN close_lists USING (photo_id)
      WHERE op = 'close_photos')
