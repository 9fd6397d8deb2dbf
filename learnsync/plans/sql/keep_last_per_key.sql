-- Newest listing row per learner id, every column as landed.
SELECT id, ord, login, first_name, last_name, email, user_type, status, timezone,
       last_updated_timestamp, landed_at
FROM learner_listing
QUALIFY row_number() OVER (PARTITION BY id ORDER BY ord DESC) = 1
