WITH d AS (SELECT DISTINCT entry_id, tenant_id, account_id, line_no, amount, currency, status, memo, tags, meta, created_at, updated_at FROM ledger_entries WHERE tenant_id IS NOT NULL AND entry_id IS NOT NULL),
r AS (SELECT d.*, count(*) OVER (PARTITION BY tenant_id, entry_id) AS versions,
  row_number() OVER (PARTITION BY tenant_id, entry_id ORDER BY updated_at DESC NULLS LAST, status DESC NULLS LAST, account_id DESC NULLS LAST, line_no DESC NULLS LAST, amount DESC NULLS LAST, currency DESC NULLS LAST, memo DESC NULLS LAST, tags DESC NULLS LAST, meta DESC NULLS LAST, created_at DESC NULLS LAST) AS rn FROM d)
SELECT entry_id, tenant_id, account_id, line_no, amount, currency, status, memo, tags, meta, created_at, updated_at, versions FROM r WHERE rn = 1
