-- requires: decode_html_entities
-- Staged enrollments without a CRM id.
-- starts with: enrollments
)
SELECT s.* FROM staged_enrollments s LEFT JOIN enrollment_ids i USING (user_id, course_id) WHERE i.remote_id IS NULL
