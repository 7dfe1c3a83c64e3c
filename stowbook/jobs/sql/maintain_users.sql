-- An id ends up with its first valid insert after its last committed delete.
WITH offers AS (
    SELECT user_id, user_name, NULL AS added_seq FROM app_users
    UNION
    SELECT user_id, user_name, seq FROM user_calls
    WHERE op = 'add_user' AND user_id IS NOT NULL AND user_name IS NOT NULL
)
SELECT * FROM offers o
WHERE NOT EXISTS (SELECT 1 FROM user_calls d
                  WHERE op = 'delete_user' AND is_persistent IS NOT FALSE
                    AND d.user_id = o.user_id AND (added_seq IS NULL OR d.seq > added_seq))
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY added_seq NULLS FIRST) = 1
