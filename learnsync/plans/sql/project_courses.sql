-- Selected, not quarantined courses as 13-column course records.
-- starts with: courses
)
SELECT * FROM staged_courses
