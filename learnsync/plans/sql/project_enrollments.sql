-- requires: decode_html_entities
-- Latest, not quarantined entries as 21-column enrollment records.
-- starts with: enrollments
)
SELECT * FROM staged_enrollments
