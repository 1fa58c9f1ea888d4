SELECT c.rel_id, list(col_name ORDER BY attnum) AS columns, list(default_expr ORDER BY attnum) AS expressions
FROM rel_columns c JOIN relations r ON r.rel_id = c.rel_id AND r.kind IN ('table', 'partitioned', 'partition')
WHERE NOT is_dropped AND generated = 's' GROUP BY c.rel_id
