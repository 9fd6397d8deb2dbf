-- requires: decode_html_entities
-- Staged enrollments with their CRM id.
-- starts with: enrollments
)
SELECT s.*, i.remote_id FROM staged_enrollments s JOIN enrollment_ids i USING (user_id, course_id)
