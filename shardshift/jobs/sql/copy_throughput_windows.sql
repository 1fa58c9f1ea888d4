WITH s AS (SELECT DISTINCT * FROM copy_progress),
d AS (SELECT s.*, lag(tuples_done) OVER w AS prev FROM s WINDOW w AS (PARTITION BY run_id, rel_id, slice ORDER BY sampled_at, sample_id)),
d2 AS (SELECT d.*, CASE WHEN prev IS NULL OR tuples_done < prev THEN tuples_done ELSE tuples_done - prev END AS delta,
  CASE WHEN prev IS NOT NULL AND tuples_done < prev THEN 1 ELSE 0 END AS restart FROM d)
SELECT run_id, rel_id, make_timestamp((epoch_us(sampled_at) // 60000000) * 60000000) AS window_start,
  sum(delta) AS tuples, count(*) AS samples FROM d2 GROUP BY ALL
