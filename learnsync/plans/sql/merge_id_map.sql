-- The contact map after merging accepted contact acks.
-- starts with: acks
)
SELECT user_id, remote_id FROM merged WHERE entity = 'contacts'
