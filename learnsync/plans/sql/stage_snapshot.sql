-- requires: decode_html_entities
-- Keys of everything staged by the run.
-- starts with: enrollments
)
SELECT 'contacts' AS entity, user_id::VARCHAR AS record_key FROM staged_contacts
UNION ALL SELECT 'courses', course_id::VARCHAR FROM staged_courses
UNION ALL SELECT 'enrollments', user_id::VARCHAR || ':' || course_id::VARCHAR FROM staged_enrollments
