WITH s AS (SELECT DISTINCT * FROM copy_progress),
l AS (SELECT run_id, rel_id, slice, min(sampled_at) AS first_at,
  arg_max({'at': sampled_at, 'tu': tuples_done, 'by': bytes_done, 'h': host}, {'at': sampled_at, 'id': sample_id}) AS last,
  count(*) AS samples FROM s GROUP BY ALL)
SELECT run_id, rel_id, slice, last.h AS host, first_at, last.at AS last_at, last.tu AS tuples,
  CASE WHEN last.at <> first_at THEN last.tu / ((epoch_us(last.at) - epoch_us(first_at)) / 1e6) END AS rows_per_sec FROM l
