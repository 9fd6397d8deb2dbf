-- Option list as catalog: last label and first position per value.
SELECT value, arg_max(label, display_order) AS label, min(display_order) AS pos, -1::BIGINT AS added_at
FROM template_options
GROUP BY value
