-- Staged contacts still without a CRM id once the acks are merged; had_error marks a 400 refusal.
-- starts with: acks
),
latest AS (
    SELECT * FROM learner_listing
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY ord DESC) = 1
), contacts AS (
    SELECT id AS user_id FROM latest
    WHERE CASE WHEN regexp_full_match(trim(last_updated_timestamp), '[+-]?[0-9]+')
               THEN try(TRY_CAST(trim(last_updated_timestamp) AS BIGINT) * 1000) END
          > (SELECT coalesce(max(last_modified_time), 0) FROM sync_cursor)
), refused AS (
    SELECT DISTINCT TRY_CAST(trim(json_extract_string(body, '$.properties.user_id')) AS BIGINT) AS user_id
    FROM crm_responses WHERE status_code = 400 AND entity = 'contacts' AND json_valid(body)
)
SELECT user_id, user_id IN (SELECT user_id FROM refused WHERE user_id IS NOT NULL) AS had_error
FROM contacts
WHERE user_id NOT IN (SELECT user_id FROM merged WHERE entity = 'contacts' AND remote_id IS NOT NULL)
