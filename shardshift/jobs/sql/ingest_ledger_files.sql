SELECT entry_id, tenant_id, account_id, line_no, amount, currency, status, memo, tags, meta, created_at, updated_at FROM ledger_entries
WHERE tenant_id IS NOT NULL AND entry_id IS NOT NULL AND amount IS NOT NULL AND coalesce(line_no > 0, true)
