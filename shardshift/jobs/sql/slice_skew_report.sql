SELECT table_name, CAST(n AS INTEGER) AS n, max_rows, min_rows, CAST(even_rows AS DOUBLE) AS even_rows,
  CASE WHEN even_rows > 0 THEN max_rows / even_rows END AS skew FROM (SELECT 'accounts' AS table_name, 4 AS n, max(coalesce(c.rows, 0)) AS max_rows, min(coalesce(c.rows, 0)) AS min_rows,
  (SELECT count(*) FROM accounts) / 4 AS even_rows
FROM range(4) s LEFT JOIN (SELECT CASE WHEN account_id IS NULL THEN 0 ELSE (('0x' || substr(md5(CAST(account_id AS VARCHAR)), 1, 4))::INTEGER) % 4 END AS slice, count(*) AS rows FROM accounts GROUP BY 1) c ON c.slice = s.range UNION ALL SELECT 'accounts' AS table_name, 8 AS n, max(coalesce(c.rows, 0)) AS max_rows, min(coalesce(c.rows, 0)) AS min_rows,
  (SELECT count(*) FROM accounts) / 8 AS even_rows
FROM range(8) s LEFT JOIN (SELECT CASE WHEN account_id IS NULL THEN 0 ELSE (('0x' || substr(md5(CAST(account_id AS VARCHAR)), 1, 4))::INTEGER) % 8 END AS slice, count(*) AS rows FROM accounts GROUP BY 1) c ON c.slice = s.range UNION ALL SELECT 'accounts' AS table_name, 16 AS n, max(coalesce(c.rows, 0)) AS max_rows, min(coalesce(c.rows, 0)) AS min_rows,
  (SELECT count(*) FROM accounts) / 16 AS even_rows
FROM range(16) s LEFT JOIN (SELECT CASE WHEN account_id IS NULL THEN 0 ELSE (('0x' || substr(md5(CAST(account_id AS VARCHAR)), 1, 4))::INTEGER) % 16 END AS slice, count(*) AS rows FROM accounts GROUP BY 1) c ON c.slice = s.range UNION ALL SELECT 'ledger_entries' AS table_name, 4 AS n, max(coalesce(c.rows, 0)) AS max_rows, min(coalesce(c.rows, 0)) AS min_rows,
  (SELECT count(*) FROM ledger_entries) / 4 AS even_rows
FROM range(4) s LEFT JOIN (SELECT CASE WHEN tenant_id IS NULL THEN 0 ELSE (('0x' || substr(md5(CAST(tenant_id AS VARCHAR)), 1, 4))::INTEGER) % 4 END AS slice, count(*) AS rows FROM ledger_entries GROUP BY 1) c ON c.slice = s.range UNION ALL SELECT 'ledger_entries' AS table_name, 8 AS n, max(coalesce(c.rows, 0)) AS max_rows, min(coalesce(c.rows, 0)) AS min_rows,
  (SELECT count(*) FROM ledger_entries) / 8 AS even_rows
FROM range(8) s LEFT JOIN (SELECT CASE WHEN tenant_id IS NULL THEN 0 ELSE (('0x' || substr(md5(CAST(tenant_id AS VARCHAR)), 1, 4))::INTEGER) % 8 END AS slice, count(*) AS rows FROM ledger_entries GROUP BY 1) c ON c.slice = s.range UNION ALL SELECT 'ledger_entries' AS table_name, 16 AS n, max(coalesce(c.rows, 0)) AS max_rows, min(coalesce(c.rows, 0)) AS min_rows,
  (SELECT count(*) FROM ledger_entries) / 16 AS even_rows
FROM range(16) s LEFT JOIN (SELECT CASE WHEN tenant_id IS NULL THEN 0 ELSE (('0x' || substr(md5(CAST(tenant_id AS VARCHAR)), 1, 4))::INTEGER) % 16 END AS slice, count(*) AS rows FROM ledger_entries GROUP BY 1) c ON c.slice = s.range)
