SELECT p.rel_id AS parent_id, coalesce(list(c.rel_id ORDER BY c.rel_id) FILTER (WHERE c.rel_id IS NOT NULL), []) AS partitions,
  CAST(count(c.rel_id) AS INTEGER) AS n_partitions,
  coalesce(bool_or(c.colocated IS DISTINCT FROM p.colocated) FILTER (WHERE c.rel_id IS NOT NULL), false) AS mixed_layout
FROM relations p LEFT JOIN relations c ON c.kind = 'partition' AND c.parent_id = p.rel_id
WHERE p.kind = 'partitioned' GROUP BY p.rel_id
