-- requires: decode_html_entities
-- Planned creates of all entities as {properties} records.
-- starts with: enrollments
), planned AS (
    SELECT 'contacts' AS entity, s.user_id::VARCHAR AS record_key, i.remote_id, json_object('user_id', s.user_id, 'firstname', s.firstname, 'lastname', s.lastname, 'login', s.login, 'email', s.email, 'membership_status', s.membership_status, 'most_recent_linkedin_badge', s.most_recent_linkedin_badge) AS props
    FROM staged_contacts s LEFT JOIN contact_ids i USING (user_id)
    UNION ALL
    SELECT 'courses', s.course_id::VARCHAR, i.remote_id, json_object('course_id', s.course_id, 'course_name', s.course_name, 'code', s.code, 'description', s.description, 'start_date', s.start_date, 'end_date', s.end_date, 'live_session_datetime', s.live_session_datetime, 'session_time', s.session_time, 'assignment_due_date', s.assignment_due_date, 'cohort_id', s.cohort_id, 'course_template_code', s.course_template_code, 'course_template_name', s.course_template_name, 'trigger_datetime', s.trigger_datetime)
    FROM staged_courses s LEFT JOIN course_ids i USING (course_id)
    UNION ALL
    SELECT 'enrollments', s.user_id::VARCHAR || ':' || s.course_id::VARCHAR, i.remote_id, json_object('user_id', s.user_id, 'course_id', s.course_id, 'instance_name', s.instance_name, 'firstname', s.firstname, 'lastname', s.lastname, 'course_name', s.course_name, 'code', s.code, 'company_cohort_id', s.company_cohort_id, 'completed_on', s.completed_on, 'completion_status', s.completion_status, 'completion_percent', s.completion_percent, 'email', s.email, 'live_session_datetime', s.live_session_datetime, 'role', s.role, 'session_time', s.session_time, 'status', s.status, 'total_time', s.total_time, 'total_time_seconds', s.total_time_seconds, 'last_accessed_unit_url', s.last_accessed_unit_url, 'linkedin_badge', s.linkedin_badge, 'assignment_complete', s.assignment_complete)
    FROM staged_enrollments s LEFT JOIN enrollment_ids i USING (user_id, course_id)
)
SELECT entity, record_key, json_object('properties', props)::VARCHAR AS payload FROM planned WHERE remote_id IS NULL
