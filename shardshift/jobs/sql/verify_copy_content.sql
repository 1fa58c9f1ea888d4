WITH m AS (SELECT entry_id, tenant_id, account_id, line_no, amount, currency, status, memo, tags, meta, created_at, updated_at, 1 AS s, 0 AS t FROM ledger_entries UNION ALL SELECT entry_id, tenant_id, account_id, line_no, amount, currency, status, memo, tags, meta, created_at, updated_at, 0, 1 FROM ledger_loaded),
g AS (SELECT sum(s) AS sn, sum(t) AS tn FROM m GROUP BY entry_id, tenant_id, account_id, line_no, amount, currency, status, memo, tags, meta, created_at, updated_at)
SELECT sum(sn) AS source_rows, sum(tn) AS target_rows, sum(greatest(sn - tn, 0)) AS missing_rows,
  sum(greatest(tn - sn, 0)) AS extra_rows, sum(greatest(sn - tn, 0)) = 0 AND sum(greatest(tn - sn, 0)) = 0 AS ok FROM g
