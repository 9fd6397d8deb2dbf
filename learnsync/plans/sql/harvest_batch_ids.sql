-- Every results[] element of successful batch creates, keys and ids as decimal integers.
-- starts with: acks
)
SELECT response_id, pos, entity, user_id, course_id, remote_id, received_at,
       remote_id IS NULL OR NOT CASE entity WHEN 'contacts' THEN user_id IS NOT NULL
                                            WHEN 'courses' THEN course_id IS NOT NULL
                                            WHEN 'enrollments' THEN user_id IS NOT NULL AND course_id IS NOT NULL
                                            ELSE false END AS bad
FROM parsed
WHERE kind = 'batch'
