-- Newest row per learner, selected when its update time (ms) is after the stored watermark.
WITH latest AS (
    SELECT * FROM learner_listing
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY ord DESC) = 1
), typed AS (
    SELECT id AS user_id,
           CASE WHEN regexp_full_match(trim(last_updated_timestamp), '[+-]?[0-9]+')
                THEN try(TRY_CAST(trim(last_updated_timestamp) AS BIGINT) * 1000) END AS updated_ms
    FROM latest
)
SELECT user_id, updated_ms
FROM typed
WHERE updated_ms > (SELECT coalesce(max(last_modified_time), 0) FROM sync_cursor)
