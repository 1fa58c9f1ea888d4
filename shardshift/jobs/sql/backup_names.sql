WITH b AS (SELECT rel_id, db_name, schema_name, rel_name, CASE WHEN strlen(rel_name || '_colocated_bak') <= 63 THEN rel_name || '_colocated_bak' ELSE substr(rel_name, 1, list_max([k FOR k IN range(0, length(rel_name) + 1) IF strlen(substr(rel_name, 1, k)) <= 40])) || '_' || substr(sha256(rel_name || '_colocated_bak'), 1, 8) || '_colocated_bak' END AS backup_name FROM relations
           WHERE kind IN ('table', 'partitioned') AND NOT suffix(rel_name, '_colocated_bak'))
SELECT rel_id, rel_name, backup_name, CAST(strlen(backup_name) AS INTEGER) AS backup_bytes,
  EXISTS (SELECT 1 FROM relations o WHERE o.db_name = b.db_name AND o.schema_name = b.schema_name AND o.rel_name = b.backup_name) AS backup_exists
FROM b
