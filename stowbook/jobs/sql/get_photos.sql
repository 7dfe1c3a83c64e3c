SELECT call_id, q.photo_id, p.photo_id IS NOT NULL AS is_found, p.description, photo_size
FROM questions q LEFT JOIN photos p ON p.photo_id = q.photo_id
WHERE op = 'get_photo'
