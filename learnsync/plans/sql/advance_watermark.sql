-- New watermark: the run start (2026-12-01T00:00:00Z) cut to seconds, never moving backwards.
SELECT greatest(coalesce(max(last_modified_time), 0), 1796083200000 - 1796083200000 % 1000) AS last_modified_time
FROM sync_cursor
