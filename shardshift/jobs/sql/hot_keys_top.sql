WITH c AS (SELECT tenant_id, count(*) AS rows FROM ledger_entries WHERE tenant_id IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY rows DESC, tenant_id) AS INTEGER) AS rank, tenant_id, rows,
  rows / (SELECT count(*) FROM ledger_entries) AS share
FROM c ORDER BY rows DESC, tenant_id LIMIT 10
