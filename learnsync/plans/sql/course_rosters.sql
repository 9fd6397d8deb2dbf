-- Members of the kept course documents, over all pages.
-- starts with: course_documents
)
SELECT DISTINCT course_id, user_id FROM members WHERE user_id IS NOT NULL
