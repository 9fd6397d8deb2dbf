WITH RECURSIVE latest_courses AS (
    SELECT * FROM course_listing
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY ord DESC) = 1
), typed_courses AS (
    SELECT *,
           trim(last_update_on) AS s0, trim(custom_field_3) AS s3, trim(custom_field_4) AS s4,
           trim(custom_field_5) AS s5, trim(custom_field_6) AS s6
    FROM latest_courses
), converted AS (
    SELECT id AS course_id, ord, name, code, description, custom_field_5, custom_field_7,
           CASE WHEN s0 IS NULL OR s0 = '' THEN NULL
     WHEN regexp_full_match(s0, '[0-9]+') THEN try(TRY_CAST(s0 AS BIGINT) * 1000)
     WHEN regexp_full_match(s0, '\d{4}-\d{2}-\d{2}') THEN epoch_ms(try_strptime(s0, '%Y-%m-%d'))
     WHEN regexp_full_match(s0, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?')
          THEN epoch_ms(try_strptime(substr(s0, 1, 19), '%Y-%m-%dT%H:%M:%S'))
     WHEN regexp_full_match(s0, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN epoch_ms(try_strptime(s0, '%Y-%m-%d %H:%M:%S'))
     WHEN regexp_full_match(s0, '\d{1,2}/\d{1,2}/\d{4}')
          THEN epoch_ms(CASE WHEN CAST(split_part(s0, '/', 1) AS INT) <= 12 THEN try_strptime(s0, '%m/%d/%Y')
                             ELSE try_strptime(s0, '%d/%m/%Y') END)
     WHEN regexp_full_match(s0, '\d{1,2}/\d{1,2}/\d{4}, \d{2}:\d{2}:\d{2}')
          THEN epoch_ms(CASE WHEN CAST(split_part(s0, '/', 1) AS INT) <= 12 THEN try_strptime(s0, '%m/%d/%Y, %H:%M:%S')
                             ELSE try_strptime(s0, '%d/%m/%Y, %H:%M:%S') END)
     WHEN regexp_full_match(lower(s0), '(january|february|march|april|may|june|july|august|september|october|november|december) \d{1,2}, \d{4} \d{1,2}:\d{2} (am|pm)')
          THEN epoch_ms(try_strptime(s0, '%B %d, %Y %I:%M %p'))
END AS updated_ms,
           CASE WHEN s3 IS NULL OR s3 = '' THEN NULL
     WHEN regexp_full_match(s3, '[0-9]+') THEN try(TRY_CAST(s3 AS BIGINT) * 1000)
     WHEN regexp_full_match(s3, '\d{4}-\d{2}-\d{2}') THEN epoch_ms(try_strptime(s3, '%Y-%m-%d'))
     WHEN regexp_full_match(s3, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?')
          THEN epoch_ms(try_strptime(substr(s3, 1, 19), '%Y-%m-%dT%H:%M:%S'))
     WHEN regexp_full_match(s3, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN epoch_ms(try_strptime(s3, '%Y-%m-%d %H:%M:%S'))
     WHEN regexp_full_match(s3, '\d{1,2}/\d{1,2}/\d{4}')
          THEN epoch_ms(CASE WHEN CAST(split_part(s3, '/', 1) AS INT) <= 12 THEN try_strptime(s3, '%m/%d/%Y')
                             ELSE try_strptime(s3, '%d/%m/%Y') END)
     WHEN regexp_full_match(s3, '\d{1,2}/\d{1,2}/\d{4}, \d{2}:\d{2}:\d{2}')
          THEN epoch_ms(CASE WHEN CAST(split_part(s3, '/', 1) AS INT) <= 12 THEN try_strptime(s3, '%m/%d/%Y, %H:%M:%S')
                             ELSE try_strptime(s3, '%d/%m/%Y, %H:%M:%S') END)
     WHEN regexp_full_match(lower(s3), '(january|february|march|april|may|june|july|august|september|october|november|december) \d{1,2}, \d{4} \d{1,2}:\d{2} (am|pm)')
          THEN epoch_ms(try_strptime(s3, '%B %d, %Y %I:%M %p'))
END AS start_date,
           CASE WHEN s4 IS NULL OR s4 = '' THEN NULL
     WHEN regexp_full_match(s4, '[0-9]+') THEN try(TRY_CAST(s4 AS BIGINT) * 1000)
     WHEN regexp_full_match(s4, '\d{4}-\d{2}-\d{2}') THEN epoch_ms(try_strptime(s4, '%Y-%m-%d'))
     WHEN regexp_full_match(s4, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?')
          THEN epoch_ms(try_strptime(substr(s4, 1, 19), '%Y-%m-%dT%H:%M:%S'))
     WHEN regexp_full_match(s4, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN epoch_ms(try_strptime(s4, '%Y-%m-%d %H:%M:%S'))
     WHEN regexp_full_match(s4, '\d{1,2}/\d{1,2}/\d{4}')
          THEN epoch_ms(CASE WHEN CAST(split_part(s4, '/', 1) AS INT) <= 12 THEN try_strptime(s4, '%m/%d/%Y')
                             ELSE try_strptime(s4, '%d/%m/%Y') END)
     WHEN regexp_full_match(s4, '\d{1,2}/\d{1,2}/\d{4}, \d{2}:\d{2}:\d{2}')
          THEN epoch_ms(CASE WHEN CAST(split_part(s4, '/', 1) AS INT) <= 12 THEN try_strptime(s4, '%m/%d/%Y, %H:%M:%S')
                             ELSE try_strptime(s4, '%d/%m/%Y, %H:%M:%S') END)
     WHEN regexp_full_match(lower(s4), '(january|february|march|april|may|june|july|august|september|october|november|december) \d{1,2}, \d{4} \d{1,2}:\d{2} (am|pm)')
          THEN epoch_ms(try_strptime(s4, '%B %d, %Y %I:%M %p'))
END AS end_date,
           CASE WHEN s6 IS NULL OR s6 = '' THEN NULL
     WHEN regexp_full_match(s6, '[0-9]+') THEN try(TRY_CAST(s6 AS BIGINT) * 1000)
     WHEN regexp_full_match(s6, '\d{4}-\d{2}-\d{2}') THEN epoch_ms(try_strptime(s6, '%Y-%m-%d'))
     WHEN regexp_full_match(s6, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?')
          THEN epoch_ms(try_strptime(substr(s6, 1, 19), '%Y-%m-%dT%H:%M:%S'))
     WHEN regexp_full_match(s6, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN epoch_ms(try_strptime(s6, '%Y-%m-%d %H:%M:%S'))
     WHEN regexp_full_match(s6, '\d{1,2}/\d{1,2}/\d{4}')
          THEN epoch_ms(CASE WHEN CAST(split_part(s6, '/', 1) AS INT) <= 12 THEN try_strptime(s6, '%m/%d/%Y')
                             ELSE try_strptime(s6, '%d/%m/%Y') END)
     WHEN regexp_full_match(s6, '\d{1,2}/\d{1,2}/\d{4}, \d{2}:\d{2}:\d{2}')
          THEN epoch_ms(CASE WHEN CAST(split_part(s6, '/', 1) AS INT) <= 12 THEN try_strptime(s6, '%m/%d/%Y, %H:%M:%S')
                             ELSE try_strptime(s6, '%d/%m/%Y, %H:%M:%S') END)
     WHEN regexp_full_match(lower(s6), '(january|february|march|april|may|june|july|august|september|october|november|december) \d{1,2}, \d{4} \d{1,2}:\d{2} (am|pm)')
          THEN epoch_ms(try_strptime(s6, '%B %d, %Y %I:%M %p'))
END AS assignment_due_date,
           CASE WHEN regexp_full_match(s5, '\d{4}-\d{2}-\d{2}') THEN try_strptime(s5, '%Y-%m-%d')
     WHEN regexp_full_match(s5, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?') THEN try_strptime(substr(s5, 1, 19), '%Y-%m-%dT%H:%M:%S')
     WHEN regexp_full_match(s5, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(s5, '%Y-%m-%d %H:%M:%S')
     WHEN regexp_full_match(s5, '\d{1,2}/\d{1,2}/\d{4}')
          THEN CASE WHEN CAST(split_part(s5, '/', 1) AS INT) <= 12 THEN try_strptime(s5, '%m/%d/%Y') ELSE try_strptime(s5, '%d/%m/%Y') END
     WHEN regexp_full_match(s5, '\d{1,2}/\d{1,2}/\d{4}, \d{2}:\d{2}:\d{2}')
          THEN CASE WHEN CAST(split_part(s5, '/', 1) AS INT) <= 12 THEN try_strptime(s5, '%m/%d/%Y, %H:%M:%S')
                    ELSE try_strptime(s5, '%d/%m/%Y, %H:%M:%S') END
     WHEN regexp_full_match(lower(s5), '(january|february|march|april|may|june|july|august|september|october|november|december) \d{1,2}, \d{4} \d{1,2}:\d{2} (am|pm)')
          THEN try_strptime(s5, '%B %d, %Y %I:%M %p')
END AS wall,
           s0, s3, s4, s5, s6,
           coalesce(custom_field_3, custom_field_4, custom_field_5, custom_field_6, custom_field_7) IS NOT NULL AS by_fields
    FROM typed_courses
), flagged AS (
    SELECT *,
           s0 IS NOT NULL AND s0 <> '' AND updated_ms IS NULL AS bad_update,
           coalesce(updated_ms > (SELECT coalesce(max(last_modified_time), 0) FROM sync_cursor), false) AS by_time,
           timezone('America/New_York', to_timestamp(epoch(wall)::BIGINT + 18000)) = wall AS standard_ok,
           timezone('America/New_York', to_timestamp(epoch(wall)::BIGINT + 14400)) = wall AS daylight_ok
    FROM converted
), selected AS (
    SELECT *,
           CASE WHEN wall IS NULL THEN NULL
                WHEN standard_ok OR NOT daylight_ok THEN (epoch(wall)::BIGINT + 18000) * 1000
                ELSE (epoch(wall)::BIGINT + 14400) * 1000 END AS live_session_datetime,
           CASE WHEN wall IS NULL THEN NULL
                ELSE strftime(wall, '%H:%M:%S') || CASE WHEN standard_ok OR NOT daylight_ok THEN ' EST' ELSE ' EDT' END END AS session_time,
           list_sort(list_filter([
               CASE WHEN code IS NULL THEN 'code' END,
               CASE WHEN s3 IS NOT NULL AND s3 <> '' AND start_date IS NULL THEN 'custom_field_3' END,
               CASE WHEN s4 IS NOT NULL AND s4 <> '' AND end_date IS NULL THEN 'custom_field_4' END,
               CASE WHEN s5 IS NOT NULL AND wall IS NULL THEN 'custom_field_5' END,
               CASE WHEN s6 IS NOT NULL AND s6 <> '' AND assignment_due_date IS NULL THEN 'custom_field_6' END,
               CASE WHEN bad_update THEN 'last_update_on' END], lambda x: x IS NOT NULL)) AS reasons
    FROM flagged
    WHERE by_fields OR by_time
), catalog AS (
    SELECT value, arg_max(label, display_order) AS label, min(display_order) AS pos
    FROM template_options GROUP BY value
), coded AS (
    SELECT course_id, ord, name,
           regexp_replace(code, '^[0-9]+', '') AS rest,
           regexp_replace(name, ' \(template\)', '', 'gi') AS label
    FROM selected WHERE code IS NOT NULL
), parts AS (
    SELECT course_id, ord, label,
           CASE WHEN strpos(rest, '-') > 0 THEN regexp_extract(rest, '^(.*)-', 1) ELSE '' END AS tc,
           string_split(rest, '-')[-1] = 'T' AS is_template
    FROM coded
), candidates AS (
    SELECT row_number() OVER (ORDER BY ord) AS i, tc AS value, label, ord AS added_at, course_id
    FROM parts WHERE is_template
), walk(i, vals, labs, added) AS (
    SELECT 0::BIGINT, (SELECT list(value) FROM catalog), (SELECT list(label) FROM catalog),
           []::STRUCT(value VARCHAR, label VARCHAR, added_at BIGINT, course_id BIGINT)[]
    UNION ALL
    SELECT w.i + 1,
           CASE WHEN NOT list_contains(w.vals, c.value) AND NOT list_contains(w.labs, c.label)
                THEN list_append(w.vals, c.value) ELSE w.vals END,
           CASE WHEN NOT list_contains(w.vals, c.value) AND NOT list_contains(w.labs, c.label)
                THEN list_append(w.labs, c.label) ELSE w.labs END,
           CASE WHEN NOT list_contains(w.vals, c.value) AND NOT list_contains(w.labs, c.label)
                THEN list_append(w.added, {'value': c.value, 'label': c.label, 'added_at': c.added_at, 'course_id': c.course_id})
                ELSE w.added END
    FROM walk w JOIN candidates c ON c.i = w.i + 1
), additions AS (
    SELECT unnest(added, recursive := true) FROM walk
    WHERE i = (SELECT coalesce(max(i), 0) FROM candidates)
), entries AS (
    SELECT value, label, pos AS rank_key, -1::BIGINT AS added_at FROM catalog
    UNION ALL
    SELECT value, label, 1000000000000000 + added_at, added_at FROM additions
), resolved AS (
    SELECT p.course_id, p.tc, p.is_template,
           EXISTS (SELECT 1 FROM entries e WHERE e.value = p.tc AND e.added_at <= p.ord) AS code_hit,
           (SELECT arg_max(e.value, e.rank_key) FROM entries e WHERE e.label = p.label AND e.added_at <= p.ord) AS label_value
    FROM parts p
), templates AS (
    SELECT course_id,
           CASE WHEN code_hit THEN tc WHEN is_template AND label_value IS NOT NULL THEN label_value ELSE tc END AS course_template_code,
           CASE WHEN code_hit THEN tc WHEN is_template AND label_value IS NOT NULL THEN label_value END AS course_template_name,
           CASE WHEN code_hit THEN 'code' WHEN is_template AND label_value IS NOT NULL THEN 'label' ELSE 'none' END AS matched
    FROM resolved
), staged_courses AS (
    SELECT s.course_id, s.name AS course_name, s.code, s.description, s.start_date, s.end_date,
           s.live_session_datetime, s.session_time, s.assignment_due_date, s.custom_field_7 AS cohort_id,
           t.course_template_code, t.course_template_name, 1796083200000::BIGINT AS trigger_datetime
    FROM selected s LEFT JOIN templates t USING (course_id)
    WHERE len(s.reasons) = 0
), course_ids AS (
    SELECT course_id, max(remote_id) AS remote_id FROM course_map WHERE remote_id IS NOT NULL GROUP BY course_id
