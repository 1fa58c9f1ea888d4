SELECT a.account_id, a.tenant_id, count(l.account_id) AS entries, CAST(sum(l.amount) AS DECIMAL(28, 2)) AS total_amount
FROM accounts a LEFT JOIN ledger_entries l ON l.account_id = a.account_id GROUP BY a.account_id, a.tenant_id
