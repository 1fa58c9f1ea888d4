SELECT b.rel_id, b.db_name, b.schema_name, b.rel_name FROM relations b
WHERE b.kind = 'table' AND suffix(b.rel_name, '_colocated_bak') AND NOT EXISTS (
  SELECT 1 FROM relations t WHERE t.kind IN ('table', 'partitioned', 'partition') AND t.db_name = b.db_name
    AND t.schema_name = b.schema_name AND CASE WHEN strlen(t.rel_name || '_colocated_bak') <= 63 THEN t.rel_name || '_colocated_bak' ELSE substr(t.rel_name, 1, list_max([k FOR k IN range(0, length(t.rel_name) + 1) IF strlen(substr(t.rel_name, 1, k)) <= 40])) || '_' || substr(sha256(t.rel_name || '_colocated_bak'), 1, 8) || '_colocated_bak' END = b.rel_name)
