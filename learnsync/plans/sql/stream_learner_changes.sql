-- Newest listed row per learner with its update time and its create or update action.
WITH latest AS (
    SELECT * FROM learner_listing
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY ord DESC) = 1
), ids AS (
    SELECT user_id, max(remote_id) AS remote_id FROM contact_map WHERE remote_id IS NOT NULL GROUP BY user_id
)
SELECT l.id AS user_id, l.ord,
       CASE WHEN regexp_full_match(trim(l.last_updated_timestamp), '[+-]?[0-9]+')
            THEN try(TRY_CAST(trim(l.last_updated_timestamp) AS BIGINT) * 1000) END AS last_updated_ms,
       CASE WHEN ids.remote_id IS NULL THEN 'create' ELSE 'update' END AS action,
       ids.remote_id, l.email
FROM latest l LEFT JOIN ids ON ids.user_id = l.id
