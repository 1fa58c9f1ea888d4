SELECT table_name, rows, CASE WHEN rows = 0 THEN 'skip' WHEN rows < 100000 THEN 'insert' ELSE 'copy' END AS method, rows AS copied FROM (
SELECT 'tenants' AS table_name, count(*) AS rows FROM tenants UNION ALL
SELECT 'accounts', count(*) FROM accounts UNION ALL SELECT 'ledger_entries', count(*) FROM ledger_entries)
