WITH ev AS (SELECT DISTINCT * FROM phase_log WHERE rel_id IS NOT NULL),
g AS (SELECT run_id, rel_id, phase, min(logged_at) FILTER (WHERE status = 'started') AS started_at,
  arg_min({'at': logged_at, 's': status}, {'at': logged_at, 'r': CASE status WHEN 'failed' THEN 0 ELSE 1 END}) FILTER (WHERE status IN ('ok', 'failed')) AS e
  FROM ev GROUP BY ALL)
SELECT run_id, rel_id, phase, started_at, e.at AS ended_at, e.s AS status,
  epoch_us(e.at) - epoch_us(started_at) AS elapsed_us FROM g
