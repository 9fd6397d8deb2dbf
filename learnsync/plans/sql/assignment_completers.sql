-- Learners with an answered event on an assignment unit listed by the course's document.
-- starts with: course_documents
)
SELECT DISTINCT a.course_id, t.user_id
FROM unit_timeline t JOIN assignments a ON a.unit_id = t.unit_id
WHERE t.event_type = 'unitprogress_assignment_answered' AND t.user_id IS NOT NULL
