SELECT account_id, tenant_id, entry_id FROM ledger_entries
