SELECT entry_id, tenant_id, account_id FROM ledger_entries l
WHERE account_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM accounts a WHERE a.account_id = l.account_id)
