-- Yes when the learner answered an assignment of the course.
-- starts with: enrollments
)
SELECT DISTINCT s.user_id, s.course_id, CASE WHEN c.user_id IS NULL THEN 'No' ELSE 'Yes' END AS assignment_complete
FROM scoped s LEFT JOIN completers c USING (user_id, course_id)
