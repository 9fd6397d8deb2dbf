-- Association payloads over the merged maps.
-- starts with: acks
),
edges AS (
    SELECT 'student_class_instance_to_contact' AS type, c.remote_id AS from_id, e.remote_id AS to_id
    FROM merged e JOIN merged c ON c.entity = 'contacts' AND c.user_id = e.user_id
    WHERE e.entity = 'enrollments' AND e.remote_id IS NOT NULL AND c.remote_id IS NOT NULL
    UNION ALL
    SELECT 'course_to_student_class_instance', c.remote_id, e.remote_id
    FROM merged e JOIN merged c ON c.entity = 'courses' AND c.course_id = e.course_id
    WHERE e.entity = 'enrollments' AND e.remote_id IS NOT NULL AND c.remote_id IS NOT NULL
)
SELECT type, from_id::VARCHAR AS from_id, to_id::VARCHAR AS to_id,
       json_object('from', json_object('id', from_id::VARCHAR), 'to', json_object('id', to_id::VARCHAR),
                   'type', type)::VARCHAR AS payload
FROM edges
