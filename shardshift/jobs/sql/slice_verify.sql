WITH m AS (SELECT entry_id, tenant_id, account_id, line_no, amount, currency, status, memo, tags, meta, created_at, updated_at, 1 AS s, 0 AS t FROM ledger_entries UNION ALL SELECT entry_id, tenant_id, account_id, line_no, amount, currency, status, memo, tags, meta, created_at, updated_at, 0, 1 FROM ledger_loaded),
g AS (SELECT CASE WHEN tenant_id IS NULL THEN 0 ELSE (('0x' || substr(md5(CAST(tenant_id AS VARCHAR)), 1, 4))::INTEGER) % 4 END AS slice, sum(s) AS sn, sum(t) AS tn FROM m GROUP BY entry_id, tenant_id, account_id, line_no, amount, currency, status, memo, tags, meta, created_at, updated_at),
p AS (SELECT slice, sum(sn) AS source_rows, sum(tn) AS target_rows, sum(greatest(sn - tn, 0)) AS missing_rows,
  sum(greatest(tn - sn, 0)) AS extra_rows FROM g GROUP BY slice)
SELECT CAST(s.range AS INTEGER) AS slice, coalesce(source_rows, 0) AS source_rows, coalesce(target_rows, 0) AS target_rows,
  coalesce(missing_rows, 0) AS missing_rows, coalesce(extra_rows, 0) AS extra_rows,
  coalesce(missing_rows, 0) = 0 AND coalesce(extra_rows, 0) = 0 AS ok
FROM range(4) s LEFT JOIN p ON p.slice = s.range
