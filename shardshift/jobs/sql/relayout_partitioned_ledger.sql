SELECT strftime(timezone('UTC', created_at), '%Y-%m') AS month, count(*) AS rows FROM ledger_entries GROUP BY 1
