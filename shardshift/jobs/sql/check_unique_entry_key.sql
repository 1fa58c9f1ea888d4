SELECT tenant_id, entry_id, count(*) AS rows FROM ledger_entries GROUP BY ALL
HAVING count(*) > 1 OR tenant_id IS NULL OR entry_id IS NULL
