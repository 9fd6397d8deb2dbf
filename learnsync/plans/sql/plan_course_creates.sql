-- Staged courses without a CRM id.
-- starts with: courses
)
SELECT * FROM staged_courses WHERE course_id NOT IN (SELECT course_id FROM course_ids)
