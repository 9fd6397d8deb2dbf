-- Assignment units of the kept course documents.
-- starts with: course_documents
)
SELECT course_id, unit_id FROM assignments
