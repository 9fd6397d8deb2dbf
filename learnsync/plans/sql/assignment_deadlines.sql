-- Members of courses with a due date and an assignment, and how their first answer compares with it.
-- starts with: course_documents
), listed AS (
    SELECT id AS course_id, trim(custom_field_6) AS s FROM course_listing
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY ord DESC) = 1
), due AS (
    SELECT course_id, CASE WHEN s IS NULL OR s = '' THEN NULL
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
    END AS due_ms
    FROM listed
), answers AS (
    SELECT a.course_id, t.user_id, min(t.occurred_at) AS first_answer
    FROM unit_timeline t JOIN assignments a ON a.unit_id = t.unit_id
    WHERE t.event_type = 'unitprogress_assignment_answered'
    GROUP BY ALL
), roster AS (
    SELECT DISTINCT course_id, user_id FROM members WHERE user_id IS NOT NULL
)
SELECT r.course_id, r.user_id, d.due_ms, a.first_answer,
       CASE WHEN epoch_us(a.first_answer) <= d.due_ms * 1000 THEN 'on_time' WHEN a.first_answer IS NOT NULL THEN 'late'
            WHEN d.due_ms < 1796083200000 THEN 'missing' ELSE 'open' END AS outcome
FROM roster r JOIN due d ON d.course_id = r.course_id LEFT JOIN answers a ON a.course_id = r.course_id AND a.user_id = r.user_id
WHERE d.due_ms IS NOT NULL AND r.course_id IN (SELECT course_id FROM assignments)
