-- Typed course listing with the update time in epoch ms.
WITH v AS (SELECT *, trim(last_update_on) AS s FROM course_listing),
t AS (SELECT *, CASE WHEN s IS NULL OR s = '' THEN NULL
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
END AS updated_ms FROM v)
SELECT id AS course_id, ord, name, code, description, updated_ms,
       custom_field_3, custom_field_4, custom_field_5, custom_field_6, custom_field_7,
       CASE WHEN s IS NOT NULL AND s <> '' AND updated_ms IS NULL THEN ['last_update_on'] ELSE []::VARCHAR[] END AS bad_fields
FROM t
