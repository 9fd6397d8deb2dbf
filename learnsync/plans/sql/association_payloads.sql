-- Both edge kinds as association records with string ids.
WITH edges AS (
    SELECT 'student_class_instance_to_contact' AS type, c.remote_id AS from_id, e.remote_id AS to_id
    FROM enrollment_map e JOIN contact_map c ON c.user_id = e.user_id
    WHERE e.remote_id IS NOT NULL AND c.remote_id IS NOT NULL
    UNION ALL
    SELECT 'course_to_student_class_instance', c.remote_id, e.remote_id
    FROM enrollment_map e JOIN course_map c ON c.course_id = e.course_id
    WHERE e.remote_id IS NOT NULL AND c.remote_id IS NOT NULL
)
SELECT type, from_id::VARCHAR AS from_id, to_id::VARCHAR AS to_id,
       json_object('from', json_object('id', from_id::VARCHAR), 'to', json_object('id', to_id::VARCHAR),
                   'type', type)::VARCHAR AS payload
FROM edges
