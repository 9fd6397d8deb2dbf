-- Staged courses with their CRM id.
-- starts with: courses
)
SELECT s.*, i.remote_id FROM staged_courses s JOIN course_ids i USING (course_id)
