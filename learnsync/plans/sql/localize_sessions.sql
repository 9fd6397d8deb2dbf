-- Live-session wall times in New York: standard time in the autumn overlap and in the spring gap.
WITH v AS (SELECT ord, id AS course_id, trim(custom_field_5) AS s, custom_field_5 IS NULL AS missing FROM course_listing),
w AS (SELECT *, CASE WHEN regexp_full_match(s, '\d{4}-\d{2}-\d{2}') THEN try_strptime(s, '%Y-%m-%d')
     WHEN regexp_full_match(s, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?') THEN try_strptime(substr(s, 1, 19), '%Y-%m-%dT%H:%M:%S')
     WHEN regexp_full_match(s, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(s, '%Y-%m-%d %H:%M:%S')
     WHEN regexp_full_match(s, '\d{1,2}/\d{1,2}/\d{4}')
          THEN CASE WHEN CAST(split_part(s, '/', 1) AS INT) <= 12 THEN try_strptime(s, '%m/%d/%Y') ELSE try_strptime(s, '%d/%m/%Y') END
     WHEN regexp_full_match(s, '\d{1,2}/\d{1,2}/\d{4}, \d{2}:\d{2}:\d{2}')
          THEN CASE WHEN CAST(split_part(s, '/', 1) AS INT) <= 12 THEN try_strptime(s, '%m/%d/%Y, %H:%M:%S')
                    ELSE try_strptime(s, '%d/%m/%Y, %H:%M:%S') END
     WHEN regexp_full_match(lower(s), '(january|february|march|april|may|june|july|august|september|october|november|december) \d{1,2}, \d{4} \d{1,2}:\d{2} (am|pm)')
          THEN try_strptime(s, '%B %d, %Y %I:%M %p')
END AS wall FROM v),
e AS (
    SELECT *, epoch(wall)::BIGINT AS secs,
           timezone('America/New_York', to_timestamp(epoch(wall)::BIGINT + 18000)) = wall AS standard_ok,
           timezone('America/New_York', to_timestamp(epoch(wall)::BIGINT + 14400)) = wall AS daylight_ok
    FROM w
)
SELECT ord, course_id,
       CASE WHEN wall IS NULL THEN NULL
            WHEN standard_ok OR NOT daylight_ok THEN (secs + 18000) * 1000
            ELSE (secs + 14400) * 1000 END AS session_ms,
       CASE WHEN wall IS NULL THEN NULL
            ELSE strftime(wall, '%H:%M:%S') || CASE WHEN standard_ok OR NOT daylight_ok THEN ' EST' ELSE ' EDT' END END AS session_time,
       NOT missing AND wall IS NULL AS bad
FROM e
