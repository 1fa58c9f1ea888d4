SELECT entry_id, tenant_id, account_id, line_no, amount, currency, status, memo, tags, meta, created_at, updated_at FROM ledger_entries WHERE CASE WHEN tenant_id IS NULL THEN 0 ELSE (('0x' || substr(md5(CAST(tenant_id AS VARCHAR)), 1, 4))::INTEGER) % 4 END = 2
