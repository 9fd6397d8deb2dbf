-- The three id maps after merging every accepted ack.
-- starts with: acks
)
SELECT entity, user_id, course_id, remote_id FROM merged
