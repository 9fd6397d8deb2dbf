-- Latest ok learner document of every affected learner, typed.
-- starts with: enrollments
)
SELECT user_id, response_id, first_name, last_name, email, status, company_cohort_id,
       coalesce(json_array_length(body, '$.courses'), 0)::INT AS n_courses
FROM user_docs
