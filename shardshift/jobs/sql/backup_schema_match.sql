WITH pairs AS (
  SELECT t.db_name, t.schema_name, t.rel_name, t.rel_id AS target_id, b.rel_id AS backup_id
  FROM relations t JOIN relations b ON b.kind = 'table' AND b.db_name = t.db_name AND b.schema_name = t.schema_name
    AND b.rel_name = CASE WHEN strlen(t.rel_name || '_colocated_bak') <= 63 THEN t.rel_name || '_colocated_bak' ELSE substr(t.rel_name, 1, list_max([k FOR k IN range(0, length(t.rel_name) + 1) IF strlen(substr(t.rel_name, 1, k)) <= 40])) || '_' || substr(sha256(t.rel_name || '_colocated_bak'), 1, 8) || '_colocated_bak' END
  WHERE t.kind IN ('table', 'partitioned')),
cols AS (SELECT rel_id, col_name, type_name, attnum FROM rel_columns WHERE NOT is_dropped),
lists AS (SELECT rel_id, list({'c': col_name, 't': type_name} ORDER BY attnum) AS l FROM cols GROUP BY rel_id),
d AS (
  SELECT p.target_id, p.backup_id, coalesce(tc.col_name, bc.col_name) AS col_name
  FROM pairs p
  JOIN (SELECT * FROM cols) tc ON tc.rel_id = p.target_id
  FULL JOIN (SELECT c.*, p2.target_id AS tid FROM cols c JOIN pairs p2 ON c.rel_id = p2.backup_id) bc
    ON bc.tid = p.target_id AND bc.col_name = tc.col_name
  WHERE tc.col_name IS NULL OR bc.col_name IS NULL OR tc.type_name IS DISTINCT FROM bc.type_name),
dd AS (SELECT target_id, backup_id, col_name FROM d WHERE target_id IS NOT NULL)
SELECT p.db_name, p.schema_name, p.rel_name, p.target_id, p.backup_id,
  coalesce(lt.l, []) = coalesce(lb.l, []) AS same_columns,
  coalesce((SELECT list_sort(list_distinct(list(col_name))) FROM (
      SELECT tc.col_name FROM cols tc WHERE tc.rel_id = p.target_id AND NOT EXISTS (
        SELECT 1 FROM cols bc WHERE bc.rel_id = p.backup_id AND bc.col_name = tc.col_name AND bc.type_name IS NOT DISTINCT FROM tc.type_name)
      UNION ALL
      SELECT bc.col_name FROM cols bc WHERE bc.rel_id = p.backup_id AND NOT EXISTS (
        SELECT 1 FROM cols tc WHERE tc.rel_id = p.target_id AND tc.col_name = bc.col_name AND bc.type_name IS NOT DISTINCT FROM tc.type_name))), []) AS differing
FROM pairs p LEFT JOIN lists lt ON lt.rel_id = p.target_id LEFT JOIN lists lb ON lb.rel_id = p.backup_id
