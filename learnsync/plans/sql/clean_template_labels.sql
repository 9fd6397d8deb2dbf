-- Course names without any ' (template)' marker, letters in any case.
SELECT ord, id AS course_id, regexp_replace(name, ' \(template\)', '', 'gi') AS label
FROM course_listing
WHERE name IS NOT NULL
