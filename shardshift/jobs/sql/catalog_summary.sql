SELECT db_name, count(*) FILTER (WHERE kind = 'table') AS tables, count(*) FILTER (WHERE kind = 'partitioned') AS partitioned,
  count(*) FILTER (WHERE kind = 'partition') AS partitions, count(*) FILTER (WHERE kind = 'index') AS indexes,
  count(*) FILTER (WHERE kind = 'view') AS views, count(*) FILTER (WHERE kind = 'matview') AS matviews,
  count(*) FILTER (WHERE kind IN ('table', 'partition') AND colocated) AS colocated_tables,
  count(*) FILTER (WHERE kind IN ('table', 'partition') AND NOT colocated) AS sharded_tables,
  count(*) FILTER (WHERE kind = 'table' AND suffix(rel_name, '_colocated_bak')) AS backups
FROM relations GROUP BY db_name
