WITH c AS (SELECT CASE WHEN tenant_id IS NULL THEN 0 ELSE (('0x' || substr(md5(CAST(tenant_id AS VARCHAR)), 1, 4))::INTEGER) % 4 END AS slice, count(*) AS rows FROM ledger_entries GROUP BY 1),
s AS (SELECT CAST(range AS INTEGER) AS slice FROM range(4)),
tot AS (SELECT count(*) AS n FROM ledger_entries)
SELECT s.slice, coalesce(c.rows, 0) AS rows, CAST(tot.n // 4 + CASE WHEN s.slice < tot.n % 4 THEN 1 ELSE 0 END AS BIGINT) AS expected_rows
FROM s CROSS JOIN tot LEFT JOIN c ON c.slice = s.slice
