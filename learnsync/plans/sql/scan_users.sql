-- Typed learner listing: update time as whole epoch seconds times 1000.
WITH typed AS (
    SELECT *,
           CASE WHEN regexp_full_match(trim(last_updated_timestamp), '[+-]?[0-9]+')
                THEN try(TRY_CAST(trim(last_updated_timestamp) AS BIGINT) * 1000) END AS updated_ms
    FROM learner_listing
)
SELECT id AS user_id, ord, login, first_name, last_name, email, status, updated_ms,
       CASE WHEN updated_ms IS NULL THEN ['last_updated_timestamp'] ELSE []::VARCHAR[] END AS bad_fields
FROM typed
