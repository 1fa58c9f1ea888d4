SELECT table_name, constraint_name, violations, violations = 0 AS ok FROM (
SELECT 'tenants' AS table_name, 'pk' AS constraint_name, coalesce((SELECT sum(n) FROM (SELECT count(*) AS n FROM tenants GROUP BY tenant_id HAVING count(*) > 1 OR tenant_id IS NULL)), 0) AS violations
UNION ALL SELECT 'accounts', 'pk', coalesce((SELECT sum(n) FROM (SELECT count(*) AS n FROM accounts GROUP BY account_id HAVING count(*) > 1 OR account_id IS NULL)), 0)
UNION ALL SELECT 'accounts', 'unique', coalesce((SELECT sum(n) FROM (SELECT count(*) AS n FROM accounts WHERE tenant_id IS NOT NULL AND account_code IS NOT NULL GROUP BY tenant_id, account_code HAVING count(*) > 1)), 0)
UNION ALL SELECT 'accounts', 'fk_tenant', (SELECT count(*) FROM accounts a WHERE tenant_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM tenants t WHERE t.tenant_id = a.tenant_id))
UNION ALL SELECT 'ledger_entries', 'pk', coalesce((SELECT sum(n) FROM (SELECT count(*) AS n FROM ledger_entries GROUP BY tenant_id, entry_id HAVING count(*) > 1 OR tenant_id IS NULL OR entry_id IS NULL)), 0)
UNION ALL SELECT 'ledger_entries', 'fk_account', (SELECT count(*) FROM ledger_entries l WHERE account_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM accounts a WHERE a.account_id = l.account_id))
UNION ALL SELECT 'ledger_entries', 'not_null_tenant_id', count(*) FILTER (WHERE tenant_id IS NULL) FROM ledger_entries UNION ALL SELECT 'ledger_entries', 'not_null_entry_id', count(*) FILTER (WHERE entry_id IS NULL) FROM ledger_entries UNION ALL SELECT 'ledger_entries', 'not_null_amount', count(*) FILTER (WHERE amount IS NULL) FROM ledger_entries UNION ALL SELECT 'ledger_entries', 'not_null_currency', count(*) FILTER (WHERE currency IS NULL) FROM ledger_entries UNION ALL SELECT 'ledger_entries', 'check_line_no', count(*) FILTER (WHERE NOT coalesce(line_no > 0, true)) FROM ledger_entries UNION ALL SELECT 'ledger_entries', 'check_status', count(*) FILTER (WHERE NOT coalesce(status IN ('posted', 'pending', 'reversed', 'void'), true)) FROM ledger_entries UNION ALL SELECT 'ledger_entries', 'check_currency', count(*) FILTER (WHERE NOT coalesce(currency = upper(regexp_replace(currency, '^\s+|\s+$', '', 'g')), true)) FROM ledger_entries)
