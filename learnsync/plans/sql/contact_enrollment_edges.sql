-- Contact id to enrollment id over the whole maps, NULL ids dropped.
SELECT c.remote_id AS from_id, e.remote_id AS to_id
FROM enrollment_map e JOIN contact_map c ON c.user_id = e.user_id
WHERE e.remote_id IS NOT NULL AND c.remote_id IS NOT NULL
