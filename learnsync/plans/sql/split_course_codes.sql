-- Course code without leading digits, split at its last dash.
WITH c AS (SELECT ord, id AS course_id, code, regexp_replace(code, '^[0-9]+', '') AS rest FROM course_listing)
SELECT ord, course_id,
       CASE WHEN code IS NULL THEN NULL
            WHEN strpos(rest, '-') > 0 THEN regexp_extract(rest, '^(.*)-', 1)
            ELSE '' END AS template_code,
       CASE WHEN code IS NULL THEN NULL ELSE string_split(rest, '-')[-1] END AS suffix,
       CASE WHEN code IS NULL THEN NULL ELSE string_split(rest, '-')[-1] = 'T' END AS is_template,
       code IS NULL AS bad
FROM c
