WITH k AS (
  SELECT rel_id, list(col_name ORDER BY key_pos) AS kc,
         coalesce(list(col_name ORDER BY key_pos) FILTER (WHERE key_order = 'HASH'), []) AS hc
  FROM rel_columns WHERE NOT is_dropped AND key_pos IS NOT NULL GROUP BY rel_id)
SELECT r.rel_id, coalesce(kc, []) AS key_cols, coalesce(hc, []) AS hash_cols,
  CASE WHEN len(coalesce(hc, [])) > 0 THEN hc ELSE coalesce(kc, []) END AS slice_key,
  CASE WHEN len(coalesce(hc, [])) > 0 THEN hc WHEN len(coalesce(kc, [])) > 0 THEN [kc[1]] ELSE [] END AS layout_key,
  len(coalesce(kc, [])) > 0 AS has_key
FROM relations r LEFT JOIN k USING (rel_id) WHERE r.kind IN ('table', 'partitioned', 'partition')
