-- Template code and name of each selected course against the catalog as it stood at that course.
-- starts with: courses
)
SELECT course_id, course_template_code, course_template_name, matched FROM templates
