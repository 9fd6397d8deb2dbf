-- Answered events on assignment units, once per event and listing course.
-- starts with: course_documents
)
SELECT DISTINCT t.event_id, a.course_id, t.unit_id, t.user_id, t.occurred_at
FROM unit_timeline t JOIN assignments a ON a.unit_id = t.unit_id
WHERE t.event_type = 'unitprogress_assignment_answered'
