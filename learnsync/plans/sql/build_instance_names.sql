-- requires: decode_html_entities
-- 'last first: course' for the latest entry of each pair with a course name.
-- starts with: enrollments
)
SELECT user_id, course_id, coalesce(last_name, '') || ' ' || coalesce(first_name, '') || ': ' || decode_html_entities(course_name) AS instance_name
FROM scoped WHERE course_name IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id, course_id ORDER BY pos DESC) = 1
