WITH RECURSIVE e AS (SELECT DISTINCT view_id AS child, ref_id AS parent FROM view_deps WHERE dep_type = 'n' AND view_id <> ref_id), v AS (SELECT rel_id FROM relations WHERE kind = 'view'),
roots AS (SELECT rel_id FROM relations WHERE kind IN ('table', 'partitioned', 'partition')),
reach(root, id, d) AS (
  SELECT r.rel_id, e.child, 1 FROM roots r JOIN e ON e.parent = r.rel_id WHERE e.child IN (SELECT rel_id FROM v)
  UNION
  SELECT x.root, e.child, x.d + 1 FROM reach x JOIN e ON e.parent = x.id
  WHERE e.child IN (SELECT rel_id FROM v) AND x.d < (SELECT count(*) FROM v)),
best AS (SELECT root, id, min(d) AS d FROM reach GROUP BY ALL)
SELECT r.rel_id, count(b.id) AS views, CAST(coalesce(max(b.d), 0) AS INTEGER) AS depth
FROM roots r LEFT JOIN best b ON b.root = r.rel_id GROUP BY r.rel_id
