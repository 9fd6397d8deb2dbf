-- Four date fields of every listed course in epoch ms; unreadable fields listed in bad_fields.
WITH f AS (
    SELECT ord, id AS course_id, 'last_update_on' AS field, trim(last_update_on) AS s FROM course_listing
    UNION ALL SELECT ord, id, 'custom_field_3', trim(custom_field_3) FROM course_listing
    UNION ALL SELECT ord, id, 'custom_field_4', trim(custom_field_4) FROM course_listing
    UNION ALL SELECT ord, id, 'custom_field_6', trim(custom_field_6) FROM course_listing
), v AS (
    SELECT *, CASE WHEN s IS NULL OR s = '' THEN NULL
     WHEN regexp_full_match(s, '[0-9]+') THEN try(TRY_CAST(s AS BIGINT) * 1000)
     WHEN regexp_full_match(s, '\d{4}-\d{2}-\d{2}') THEN epoch_ms(try_strptime(s, '%Y-%m-%d'))
     WHEN regexp_full_match(s, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?')
          THEN epoch_ms(try_strptime(substr(s, 1, 19), '%Y-%m-%dT%H:%M:%S'))
     WHEN regexp_full_match(s, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN epoch_ms(try_strptime(s, '%Y-%m-%d %H:%M:%S'))
     WHEN regexp_full_match(s, '\d{1,2}/\d{1,2}/\d{4}')
          THEN epoch_ms(CASE WHEN CAST(split_part(s, '/', 1) AS INT) <= 12 THEN try_strptime(s, '%m/%d/%Y')
                             ELSE try_strptime(s, '%d/%m/%Y') END)
     WHEN regexp_full_match(s, '\d{1,2}/\d{1,2}/\d{4}, \d{2}:\d{2}:\d{2}')
          THEN epoch_ms(CASE WHEN CAST(split_part(s, '/', 1) AS INT) <= 12 THEN try_strptime(s, '%m/%d/%Y, %H:%M:%S')
                             ELSE try_strptime(s, '%d/%m/%Y, %H:%M:%S') END)
     WHEN regexp_full_match(lower(s), '(january|february|march|april|may|june|july|august|september|october|november|december) \d{1,2}, \d{4} \d{1,2}:\d{2} (am|pm)')
          THEN epoch_ms(try_strptime(s, '%B %d, %Y %I:%M %p'))
END AS ms FROM f
)
SELECT ord, course_id,
       max(ms) FILTER (WHERE field = 'last_update_on') AS last_update_ms,
       max(ms) FILTER (WHERE field = 'custom_field_3') AS start_ms,
       max(ms) FILTER (WHERE field = 'custom_field_4') AS end_ms,
       max(ms) FILTER (WHERE field = 'custom_field_6') AS due_ms,
       coalesce(list_sort(list(field) FILTER (WHERE s IS NOT NULL AND s <> '' AND ms IS NULL)), []::VARCHAR[]) AS bad_fields
FROM v
GROUP BY ord, course_id
