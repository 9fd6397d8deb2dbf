-- requires: decode_html_entities
-- Rows fetched, staged and quarantined per entity.
-- starts with: enrollments
)
SELECT 'fetched' AS stage, 'courses' AS entity, (SELECT count(*) FROM course_listing) AS n
UNION ALL SELECT 'fetched', 'users', (SELECT count(*) FROM learner_listing)
UNION ALL SELECT 'staged', 'contacts', (SELECT count(*) FROM staged_contacts)
UNION ALL SELECT 'staged', 'courses', (SELECT count(*) FROM staged_courses)
UNION ALL SELECT 'staged', 'enrollments', (SELECT count(*) FROM staged_enrollments)
UNION ALL SELECT 'quarantined', 'contacts', (SELECT count(*) FROM quarantine WHERE entity = 'contacts')
UNION ALL SELECT 'quarantined', 'courses', (SELECT count(*) FROM quarantine WHERE entity = 'courses')
UNION ALL SELECT 'quarantined', 'enrollments', (SELECT count(*) FROM quarantine WHERE entity = 'enrollments')
