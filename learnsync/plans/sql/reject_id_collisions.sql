-- Acks refused because the map already gives the id to another key, or an earlier claim took it.
-- starts with: acks
)
SELECT entity, user_id, course_id, remote_id, CASE WHEN owned THEN 'owned' ELSE 'claimed' END AS reason
FROM judged
WHERE owned OR claimed
