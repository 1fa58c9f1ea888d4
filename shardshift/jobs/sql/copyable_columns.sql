WITH c AS (SELECT rel_id, list(col_name ORDER BY attnum) AS cols FROM rel_columns
           WHERE NOT is_dropped AND generated = '' GROUP BY rel_id)
SELECT r.rel_id, coalesce(cols, []) AS columns, CAST(len(coalesce(cols, [])) AS INTEGER) AS n_columns,
       len(coalesce(cols, [])) > 0 AS copyable
FROM relations r LEFT JOIN c USING (rel_id) WHERE r.kind IN ('table', 'partitioned', 'partition')
