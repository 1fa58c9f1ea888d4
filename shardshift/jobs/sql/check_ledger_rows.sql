SELECT 'not_null_tenant_id' AS rule, count(*) FILTER (WHERE tenant_id IS NULL) AS violations FROM ledger_entries UNION ALL SELECT 'not_null_entry_id' AS rule, count(*) FILTER (WHERE entry_id IS NULL) AS violations FROM ledger_entries UNION ALL SELECT 'not_null_amount' AS rule, count(*) FILTER (WHERE amount IS NULL) AS violations FROM ledger_entries UNION ALL SELECT 'not_null_currency' AS rule, count(*) FILTER (WHERE currency IS NULL) AS violations FROM ledger_entries UNION ALL SELECT 'check_line_no' AS rule, count(*) FILTER (WHERE NOT coalesce(line_no > 0, true)) AS violations FROM ledger_entries UNION ALL SELECT 'check_status' AS rule, count(*) FILTER (WHERE NOT coalesce(status IN ('posted', 'pending', 'reversed', 'void'), true)) AS violations FROM ledger_entries UNION ALL SELECT 'check_currency' AS rule, count(*) FILTER (WHERE NOT coalesce(currency = upper(regexp_replace(currency, '^\s+|\s+$', '', 'g')), true)) AS violations FROM ledger_entries
