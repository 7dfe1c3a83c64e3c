WITH user_ops AS (
    SELECT DISTINCT * FROM user_calls WHERE op IN ('add_user', 'delete_user')
), traced AS (
    SELECT c.*, coalesce(
        (SELECT arg_max(e.op = 'add_user', e.seq) FROM user_ops e
         WHERE e.user_id = c.user_id AND e.seq < c.seq
           AND if(e.op = 'add_user', e.user_name IS NOT NULL, e.is_persistent IS NOT FALSE)),
        EXISTS (SELECT 1 FROM app_users u WHERE u.user_id = c.user_id)) AS in_use
    FROM user_ops c
), coded AS (
    SELECT seq, op,
           CASE WHEN op = 'delete_user' THEN if(in_use, 0, 1)
                WHEN user_id IS NULL OR user_name IS NULL THEN 4
                ELSE if(in_use, 2, 0) END AS status_code
    FROM traced
)
SELECT seq, op, status, status_code, violation, (status = 'OK')::INT AS rows_affected
FROM coded
JOIN (VALUES (0, 'OK', NULL), (1, 'NOT_EXISTS', NULL), (2, 'ALREADY_EXISTS', 'UNIQUE_VIOLATION'),
             (4, 'BAD_PARAMS', 'NOT_NULL_VIOLATION')) AS t (status_code, status, violation)
USING (status_code)
