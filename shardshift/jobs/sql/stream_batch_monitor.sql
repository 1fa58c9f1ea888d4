WITH ev AS (SELECT DISTINCT * FROM phase_log),
r AS (SELECT batch_id, run_id, max(logged_at) AS last_t,
  CASE WHEN bool_or(status = 'failed') THEN 'failed' WHEN bool_or(phase = 'views' AND status = 'ok') THEN 'ok' ELSE 'incomplete' END AS outcome
  FROM ev GROUP BY ALL)
SELECT batch_id, count(*) AS runs, arg_max(run_id, {'t': last_t, 'r': run_id}) AS last_run_id,
  arg_max(outcome, {'t': last_t, 'r': run_id}) AS last_outcome, max(last_t) AS last_at FROM r GROUP BY batch_id
