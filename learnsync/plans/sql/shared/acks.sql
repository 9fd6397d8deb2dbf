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
), acks AS (
    SELECT * FROM parsed
    WHERE remote_id IS NOT NULL
      AND CASE entity WHEN 'contacts' THEN user_id IS NOT NULL
                      WHEN 'courses' THEN course_id IS NOT NULL
                      WHEN 'enrollments' THEN user_id IS NOT NULL AND course_id IS NOT NULL
                      ELSE false END
    QUALIFY row_number() OVER (PARTITION BY entity, user_id, course_id, remote_id
                               ORDER BY received_at, response_id, pos) = 1
), maps AS (
    SELECT 'contacts' AS entity, user_id, NULL::BIGINT AS course_id, remote_id FROM contact_map
    UNION ALL SELECT 'courses', NULL::BIGINT, course_id, remote_id FROM course_map
    UNION ALL SELECT 'enrollments', user_id, course_id, remote_id FROM enrollment_map
), judged AS (
    SELECT a.*,
           EXISTS (SELECT 1 FROM maps m
                   WHERE m.entity = a.entity AND m.remote_id = a.remote_id
                     AND (m.user_id IS DISTINCT FROM a.user_id OR m.course_id IS DISTINCT FROM a.course_id)) AS owned,
           EXISTS (SELECT 1 FROM acks b
                   WHERE b.entity = a.entity AND b.remote_id = a.remote_id
                     AND (b.user_id IS DISTINCT FROM a.user_id OR b.course_id IS DISTINCT FROM a.course_id)
                     AND (b.received_at < a.received_at
                          OR (b.received_at = a.received_at AND b.response_id < a.response_id)
                          OR (b.received_at = a.received_at AND b.response_id = a.response_id AND b.pos < a.pos))) AS claimed
    FROM acks a
), accepted AS (
    SELECT entity, user_id, course_id, remote_id, received_at, response_id, pos FROM judged WHERE NOT owned AND NOT claimed
    QUALIFY row_number() OVER (PARTITION BY entity, user_id, course_id
                               ORDER BY received_at DESC, response_id DESC, pos DESC) = 1
), merged AS (
    SELECT * FROM maps m
    WHERE NOT EXISTS (SELECT 1 FROM accepted a WHERE a.entity = m.entity
                      AND a.user_id IS NOT DISTINCT FROM m.user_id AND a.course_id IS NOT DISTINCT FROM m.course_id)
    UNION ALL
    SELECT entity, user_id, course_id, remote_id FROM accepted
