WITH ev AS (SELECT DISTINCT * FROM phase_log)
SELECT run_id, max(batch_id) AS batch_id, count(DISTINCT rel_id) AS tables, count(DISTINCT log_id) AS events,
  min(logged_at) AS first_at, max(logged_at) AS last_at,
  CASE WHEN bool_or(status = 'failed') THEN 'failed' WHEN bool_or(phase = 'views' AND status = 'ok') THEN 'ok' ELSE 'incomplete' END AS outcome,
  bool_or(phase = 'rollback') AS rolled_back
FROM ev GROUP BY run_id
