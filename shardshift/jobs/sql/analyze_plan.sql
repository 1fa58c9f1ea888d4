WITH tg AS (
  SELECT batch_id, db_name, coalesce(schema_name, 'public') AS schema_name, regexp_replace(rel_name, '^\s+|\s+$', '', 'g') AS rel_name,
         count(*) AS requests, max(coalesce(shards, 1)) AS requested_shards, bool_and("analyze") AS option_on
  FROM migration_requests GROUP BY ALL),
obj AS (
  SELECT tg.*, t.rel_id AS t_id, t.kind AS t_kind, t.colocated AS t_col, t.has_stats AS t_stats, t.tablets AS t_tablets,
         b.rel_id AS b_id, b.has_stats AS b_stats
  FROM tg
  LEFT JOIN relations t ON t.db_name = tg.db_name AND t.schema_name = tg.schema_name AND t.rel_name = tg.rel_name
  LEFT JOIN relations b ON b.db_name = tg.db_name AND b.schema_name = tg.schema_name AND b.rel_name = CASE WHEN strlen(tg.rel_name || '_colocated_bak') <= 63 THEN tg.rel_name || '_colocated_bak' ELSE substr(tg.rel_name, 1, list_max([k FOR k IN range(0, length(tg.rel_name) + 1) IF strlen(substr(tg.rel_name, 1, k)) <= 40])) || '_' || substr(sha256(tg.rel_name || '_colocated_bak'), 1, 8) || '_colocated_bak' END),
st AS (
  SELECT obj.*,
    CASE WHEN t_id IS NOT NULL AND t_kind NOT IN ('table', 'partition') THEN 'not_a_table'
         WHEN t_id IS NOT NULL AND b_id IS NOT NULL THEN 'phase1_done'
         WHEN t_id IS NOT NULL AND t_col THEN 'ready'
         WHEN t_id IS NOT NULL AND NOT t_col THEN 'complete'
         WHEN t_id IS NOT NULL THEN 'unknown'
         WHEN b_id IS NOT NULL THEN 'corrupt' ELSE 'missing' END AS state,
    CASE WHEN t_id IS NULL THEN 'not_found'
         WHEN t_kind NOT IN ('table', 'partition') THEN 'not_a_table'
         WHEN t_col THEN 'colocated'
         WHEN NOT t_col AND b_id IS NOT NULL THEN 'resume'
         WHEN NOT t_col THEN 'already_uncolocated' ELSE 'unknown_colocation' END AS reason
  FROM obj)
SELECT batch_id, db_name, schema_name, rel_name,
  coalesce(CASE reason WHEN 'colocated' THEN t_stats ELSE b_stats END, false) AS had_stats, option_on,
  coalesce(CASE reason WHEN 'colocated' THEN t_stats ELSE b_stats END, false) AND option_on AS will_analyze
FROM st WHERE reason IN ('colocated', 'resume')
