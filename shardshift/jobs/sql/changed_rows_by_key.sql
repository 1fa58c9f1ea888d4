WITH m AS (SELECT entry_id, tenant_id, account_id, line_no, amount, currency, status, memo, tags, meta, created_at, updated_at, 1 AS s, 0 AS t FROM ledger_entries WHERE tenant_id IS NOT NULL AND entry_id IS NOT NULL
           UNION ALL SELECT entry_id, tenant_id, account_id, line_no, amount, currency, status, memo, tags, meta, created_at, updated_at, 0, 1 FROM ledger_loaded WHERE tenant_id IS NOT NULL AND entry_id IS NOT NULL),
g AS (SELECT tenant_id, entry_id, sum(s) AS sn, sum(t) AS tn FROM m GROUP BY entry_id, tenant_id, account_id, line_no, amount, currency, status, memo, tags, meta, created_at, updated_at)
SELECT tenant_id, entry_id, sum(sn) AS source_rows, sum(tn) AS target_rows FROM g GROUP BY tenant_id, entry_id
HAVING sum(sn) > 0 AND sum(tn) > 0 AND bool_or(sn <> tn)
