-- Quarantined records per entity and failing field.
-- starts with: enrollments
)
SELECT entity, reason, count(*) AS n FROM (SELECT entity, unnest(reasons) AS reason FROM quarantine) GROUP BY entity, reason
