-- Enrollments of every learner document, summed up by company cohort and course.
-- starts with: course_documents
), documents AS (
    SELECT user_id, body FROM classified
    WHERE endpoint = 'users/id' AND is_json AND NOT has_error AND user_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY fetched_at DESC, response_id DESC) = 1
), listed AS (
    SELECT user_id, json_extract_string(body, '$.custom_field_4') AS cohort,
           unnest(from_json(json_extract(body, '$.courses'), '[{"id":"VARCHAR","completion_status":"VARCHAR","completion_percentage":"VARCHAR","total_time_seconds":"VARCHAR"}]')) AS e,
           generate_subscripts(from_json(json_extract(body, '$.courses'), '[{"id":"VARCHAR"}]'), 1) AS pos
    FROM documents
), enrolled AS (
    SELECT user_id, cohort, e, CASE WHEN regexp_full_match(trim(e.id), '[+-]?[0-9]+') THEN TRY_CAST(trim(e.id) AS BIGINT) END AS course_id
    FROM listed
    WHERE regexp_full_match(trim(e.id), '[+-]?[0-9]+')
    QUALIFY row_number() OVER (PARTITION BY user_id, TRY_CAST(trim(e.id) AS BIGINT) ORDER BY pos DESC) = 1
), completers AS (
    SELECT DISTINCT a.course_id, t.user_id
    FROM unit_timeline t JOIN assignments a ON a.unit_id = t.unit_id
    WHERE t.event_type = 'unitprogress_assignment_answered' AND t.user_id IS NOT NULL
), numbers AS (
    SELECT n.*, c.user_id IS NOT NULL AS answered,
           CASE WHEN regexp_full_match(trim(e.completion_percentage), '[+-]?[0-9]+') THEN TRY_CAST(trim(e.completion_percentage) AS BIGINT) END AS percent,
           CASE WHEN regexp_full_match(trim(e.total_time_seconds), '[+-]?[0-9]+') THEN TRY_CAST(trim(e.total_time_seconds) AS BIGINT) END AS seconds
    FROM enrolled n LEFT JOIN completers c ON c.course_id = n.course_id AND c.user_id = n.user_id
)
SELECT cohort AS company_cohort_id, course_id, count(*) AS enrolled,
       count(*) FILTER (WHERE e.completion_status = 'completed') AS completed,
       count(*) FILTER (WHERE answered) AS answered,
       avg(percent) AS mean_percent, sum(seconds)::BIGINT AS total_seconds
FROM numbers
GROUP BY cohort, course_id
