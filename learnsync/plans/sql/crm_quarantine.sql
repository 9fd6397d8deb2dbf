-- Create responses the id maps cannot use: unparsable 201 bodies, and acks missing a key or id.
WITH batch AS (
    SELECT response_id, entity, received_at, body,
           unnest(range(CAST(json_array_length(body, '$.results') AS BIGINT))) AS pos
    FROM crm_responses
    WHERE status_code = 201 AND operation = 'batch_create' AND json_valid(body) AND json_type(body) = 'OBJECT'
), batch_rows AS (
    SELECT 'batch' AS kind, response_id, pos::INT AS pos, entity, received_at,
           json_extract_string(body, '$.results[' || pos || '].properties.user_id') AS u,
           json_extract_string(body, '$.results[' || pos || '].properties.course_id') AS c,
           json_extract_string(body, '$.results[' || pos || '].id') AS r
    FROM batch
), single_rows AS (
    SELECT 'single' AS kind, response_id, 0 AS pos, entity, received_at,
           json_extract_string(body, '$.properties.user_id') AS u,
           json_extract_string(body, '$.properties.course_id') AS c,
           json_extract_string(body, '$.id') AS r
    FROM crm_responses
    WHERE status_code = 201 AND operation = 'create' AND json_valid(body) AND json_type(body) = 'OBJECT'
), parsed AS (
    SELECT kind, response_id, pos, entity, received_at,
           CASE WHEN entity <> 'courses' AND regexp_full_match(trim(u), '[+-]?[0-9]+') THEN TRY_CAST(trim(u) AS BIGINT) END AS user_id,
           CASE WHEN entity <> 'contacts' AND regexp_full_match(trim(c), '[+-]?[0-9]+') THEN TRY_CAST(trim(c) AS BIGINT) END AS course_id,
           CASE WHEN regexp_full_match(trim(r), '[+-]?[0-9]+') THEN TRY_CAST(trim(r) AS BIGINT) END AS remote_id
    FROM (SELECT * FROM batch_rows UNION ALL SELECT * FROM single_rows)
)
SELECT response_id, NULL::INT AS pos, entity, 'unparsable_body' AS reason
FROM crm_responses
WHERE status_code = 201 AND NOT coalesce(json_valid(body) AND try(json_type(body)) = 'OBJECT', false)
UNION ALL
SELECT response_id, pos, entity, 'bad_ack'
FROM parsed
WHERE remote_id IS NULL OR NOT CASE entity WHEN 'contacts' THEN user_id IS NOT NULL
                                           WHEN 'courses' THEN course_id IS NOT NULL
                                           WHEN 'enrollments' THEN user_id IS NOT NULL AND course_id IS NOT NULL
                                           ELSE false END
