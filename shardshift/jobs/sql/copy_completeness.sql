WITH s AS (SELECT DISTINCT * FROM copy_progress),
l AS (SELECT run_id, rel_id, slice, min(sampled_at) AS first_at,
  arg_max({'at': sampled_at, 'tu': tuples_done, 'by': bytes_done, 'h': host}, {'at': sampled_at, 'id': sample_id}) AS last,
  count(*) AS samples FROM s GROUP BY ALL),
ev AS (SELECT DISTINCT * FROM phase_log WHERE phase = 'copy' AND status = 'ok' AND method = 'copy'),
x AS (SELECT run_id, rel_id, max(rows) AS expected_rows FROM ev GROUP BY ALL),
t AS (SELECT run_id, rel_id, count(*) AS slices, sum(last.tu) AS copied, max(last.tu) AS mx, min(last.tu) AS mn FROM l GROUP BY ALL)
SELECT x.run_id, x.rel_id, x.expected_rows, CAST(coalesce(slices, 0) AS INTEGER) AS slices, CAST(coalesce(copied, 0) AS BIGINT) AS copied_rows,
  mx AS max_slice_rows, mn AS min_slice_rows, coalesce(copied, 0) = x.expected_rows AS complete
FROM x LEFT JOIN t USING (run_id, rel_id)
