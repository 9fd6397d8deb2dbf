-- Changed learners planned as contact creates or updates, with their JSON payloads.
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
), ids AS (
    SELECT user_id, max(remote_id) AS remote_id FROM contact_map WHERE remote_id IS NOT NULL GROUP BY user_id
), planned AS (
    SELECT c.*, ids.remote_id,
           json_object('user_id', c.user_id, 'firstname', c.firstname, 'lastname', c.lastname,
                       'login', c.login, 'email', c.email, 'membership_status', c.membership_status,
                       'most_recent_linkedin_badge', c.most_recent_linkedin_badge) AS props
    FROM contacts c LEFT JOIN ids USING (user_id)
)
SELECT user_id,
       CASE WHEN remote_id IS NULL THEN 'create' ELSE 'update' END AS action,
       remote_id,
       CASE WHEN remote_id IS NULL THEN json_object('properties', props)
            ELSE json_object('id', remote_id, 'properties', props) END::VARCHAR AS payload
FROM planned
