SELECT entry_id, tenant_id, account_id, line_no, amount, currency, status, memo, tags, meta, created_at, updated_at, count(*) AS copies FROM ledger_entries GROUP BY ALL
