-- Staged contacts without a CRM id (a NULL map id counts as absent).
WITH latest AS (
    SELECT * FROM learner_listing
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY ord DESC) = 1
), contacts AS (
    SELECT id AS user_id, first_name AS firstname, last_name AS lastname, login, email,
           status AS membership_status, NULL::VARCHAR AS most_recent_linkedin_badge
    FROM latest
    WHERE CASE WHEN regexp_full_match(trim(last_updated_timestamp), '[+-]?[0-9]+')
               THEN try(TRY_CAST(trim(last_updated_timestamp) AS BIGINT) * 1000) END
          > (SELECT coalesce(max(last_modified_time), 0) FROM sync_cursor)
)
SELECT c.*
FROM contacts c
WHERE c.user_id NOT IN (SELECT user_id FROM contact_map WHERE remote_id IS NOT NULL)
