-- Existing catalog entries, then additions ranked after the largest existing position.
-- starts with: courses
)
SELECT value, label, pos, -1::BIGINT AS added_at FROM catalog
UNION ALL
SELECT value, label, (SELECT max(pos) FROM catalog) + row_number() OVER (ORDER BY added_at), added_at FROM additions
