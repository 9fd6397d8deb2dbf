-- Course entries of affected learners' documents that name staged courses.
-- starts with: enrollments
)
SELECT user_id, course_id, pos, course_name, code, live_session_datetime, session_time FROM scoped
