-- Changed learners and members of staged courses.
-- starts with: enrollments
)
SELECT user_id FROM affected
