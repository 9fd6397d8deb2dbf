-- requires: decode_html_entities
-- Creates refused as existing, re-planned as updates on the returned id.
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
), conflicts AS (
    SELECT entity, received_at, response_id,
           CASE WHEN entity <> 'courses' THEN (CASE WHEN regexp_full_match(trim(json_extract_string(body, '$.properties.user_id')), '[+-]?[0-9]+') THEN TRY_CAST(trim(json_extract_string(body, '$.properties.user_id')) AS BIGINT) END) END AS u,
           CASE WHEN entity <> 'contacts' THEN (CASE WHEN regexp_full_match(trim(json_extract_string(body, '$.properties.course_id')), '[+-]?[0-9]+') THEN TRY_CAST(trim(json_extract_string(body, '$.properties.course_id')) AS BIGINT) END) END AS c,
           (CASE WHEN regexp_full_match(trim(json_extract_string(body, '$.context.id[0]')), '[+-]?[0-9]+') THEN TRY_CAST(trim(json_extract_string(body, '$.context.id[0]')) AS BIGINT) END) AS remote_id
    FROM crm_responses
    WHERE status_code = 409 AND json_valid(body) AND try(json_type(body)) = 'OBJECT'
      AND json_extract_string(body, '$.category') = 'CONFLICT'
), conflict_keys AS (
    SELECT entity,
           CASE entity WHEN 'contacts' THEN u::VARCHAR WHEN 'courses' THEN c::VARCHAR ELSE u::VARCHAR || ':' || c::VARCHAR END AS record_key,
           remote_id
    FROM conflicts
    WHERE remote_id IS NOT NULL
      AND CASE entity WHEN 'contacts' THEN u IS NOT NULL WHEN 'courses' THEN c IS NOT NULL ELSE u IS NOT NULL AND c IS NOT NULL END
    QUALIFY row_number() OVER (PARTITION BY entity, record_key ORDER BY received_at DESC, response_id DESC) = 1
)
SELECT p.entity, p.record_key, k.remote_id, json_object('id', k.remote_id, 'properties', p.props)::VARCHAR AS payload
FROM planned p JOIN conflict_keys k USING (entity, record_key) WHERE p.remote_id IS NULL
