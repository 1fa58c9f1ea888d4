WITH q AS (SELECT l.*, list_sort(list_filter([CASE WHEN tenant_id IS NULL THEN 'not_null_tenant_id' END, CASE WHEN entry_id IS NULL THEN 'not_null_entry_id' END, CASE WHEN amount IS NULL THEN 'not_null_amount' END, CASE WHEN currency IS NULL THEN 'not_null_currency' END, CASE WHEN NOT coalesce(line_no > 0, true) THEN 'check_line_no' END, CASE WHEN NOT coalesce(status IN ('posted', 'pending', 'reversed', 'void'), true) THEN 'check_status' END, CASE WHEN NOT coalesce(currency = upper(regexp_replace(currency, '^\s+|\s+$', '', 'g')), true) THEN 'check_currency' END,
  CASE WHEN account_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM accounts a WHERE a.account_id = l.account_id) THEN 'fk_account' END], lambda x: x IS NOT NULL)) AS failed_rules
  FROM ledger_entries l)
SELECT entry_id, tenant_id, account_id, line_no, amount, currency, status, memo, tags, meta, created_at, updated_at, failed_rules FROM q WHERE len(failed_rules) > 0
