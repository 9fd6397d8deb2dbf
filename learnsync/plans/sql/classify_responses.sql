-- Response classes from a top-level error member; invalid or non-container bodies are errors.
WITH r AS (
    SELECT response_id, endpoint, body,
           coalesce(json_valid(body) AND try(json_type(body)) IN ('OBJECT', 'ARRAY'), false) AS is_json
    FROM lms_responses
), e AS (
    SELECT *,
           coalesce(is_json AND try(json_type(body)) = 'OBJECT' AND list_contains(try(json_keys(body)), 'error'), false) AS has_error
    FROM r
)
SELECT response_id, endpoint,
       CASE WHEN has_error AND try(json_extract(body, '$.error'))::VARCHAR LIKE '%does not exist%' THEN 'not_found'
            WHEN has_error THEN 'error'
            WHEN NOT is_json THEN 'error'
            ELSE 'ok' END AS class
FROM e
