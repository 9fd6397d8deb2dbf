-- NULL ids, ids shared by several keys, and keys with several rows, over the three maps.
WITH m AS (
    SELECT 'contacts' AS entity, user_id::VARCHAR AS record_key, remote_id FROM contact_map
    UNION ALL SELECT 'courses', course_id::VARCHAR, remote_id FROM course_map
    UNION ALL SELECT 'enrollments', user_id::VARCHAR || ':' || course_id::VARCHAR, remote_id FROM enrollment_map
), shared AS (
    SELECT entity, remote_id FROM m WHERE remote_id IS NOT NULL
    GROUP BY entity, remote_id HAVING count(DISTINCT record_key) > 1
)
SELECT DISTINCT entity, record_key, 'null_remote_id' AS reason, NULL::BIGINT AS remote_id FROM m WHERE remote_id IS NULL
UNION ALL
SELECT entity, record_key, 'shared_remote_id', min(remote_id)
FROM m JOIN shared USING (entity, remote_id) GROUP BY entity, record_key
UNION ALL
SELECT entity, record_key, 'repeated_key', NULL FROM m GROUP BY entity, record_key HAVING count(*) > 1
