WITH p AS (SELECT view_id, ref_id, count(*) AS rows FROM view_deps GROUP BY ALL),
f AS (SELECT p.*, view_id NOT IN (SELECT rel_id FROM relations) AS vm, ref_id NOT IN (SELECT rel_id FROM relations) AS rm FROM p)
SELECT view_id, ref_id, CASE WHEN vm AND rm THEN 'both' WHEN vm THEN 'view' ELSE 'ref' END AS missing, rows
FROM f WHERE vm OR rm
