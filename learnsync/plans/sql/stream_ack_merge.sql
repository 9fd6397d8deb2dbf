-- Final id maps of the ack stream: the same maps as merging all acks at once.
-- starts with: acks
)
SELECT entity, user_id, course_id, remote_id FROM merged
