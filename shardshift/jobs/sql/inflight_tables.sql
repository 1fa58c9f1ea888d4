WITH ev AS (SELECT DISTINCT * FROM phase_log),
latest AS (SELECT batch_id, arg_max(run_id, {'at': logged_at, 'r': run_id}) AS run_id FROM ev GROUP BY batch_id),
r AS (SELECT ev.* FROM ev JOIN latest USING (batch_id, run_id)
      WHERE NOT EXISTS (SELECT 1 FROM ev e2 WHERE e2.run_id = ev.run_id AND e2.batch_id = ev.batch_id AND e2.phase = 'rollback'))
SELECT batch_id, rel_id, run_id, min(phase) FILTER (WHERE status = 'failed') AS failed_phase FROM r
WHERE rel_id IS NOT NULL GROUP BY ALL
HAVING bool_or(phase = 'phase1' AND status = 'ok') AND NOT bool_or(phase = 'finalize' AND status = 'ok')
