-- Catalog additions by a literal sequential visit of template courses in listing order.
-- starts with: courses
)
SELECT value, label, added_at, course_id FROM additions
