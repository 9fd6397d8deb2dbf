WITH classified AS (
    SELECT r.*,
           coalesce(json_valid(body) AND try(json_type(body)) IN ('OBJECT', 'ARRAY'), false) AS is_json,
           coalesce(json_valid(body) AND try(json_type(body)) = 'OBJECT' AND list_contains(try(json_keys(body)), 'error'), false) AS has_error
    FROM lms_responses r
), kept AS (
    SELECT * FROM classified
    WHERE endpoint = 'courses/id' AND is_json AND NOT has_error
    QUALIFY row_number() OVER (PARTITION BY course_id, page ORDER BY fetched_at DESC, response_id DESC) = 1
), unit_entries AS (
    SELECT course_id, page, unnest(from_json(json_extract(body, '$.units'), '[{"id":"VARCHAR","type":"VARCHAR"}]')) AS u FROM kept
), units AS (
    SELECT course_id, page,
           CASE WHEN regexp_full_match(trim(u.id), '[+-]?[0-9]+') THEN TRY_CAST(trim(u.id) AS BIGINT) END AS unit_id,
           u.type AS type
    FROM unit_entries
), member_entries AS (
    SELECT course_id, page, unnest(from_json(json_extract(body, '$.users'), '[{"id":"VARCHAR"}]')) AS m FROM kept
), members AS (
    SELECT course_id, page,
           CASE WHEN regexp_full_match(trim(m.id), '[+-]?[0-9]+') THEN TRY_CAST(trim(m.id) AS BIGINT) END AS user_id
    FROM member_entries
), assignments AS (
    SELECT DISTINCT course_id, unit_id FROM units WHERE unit_id IS NOT NULL AND type = 'Assignment'
