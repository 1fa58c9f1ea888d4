WITH s AS (SELECT tenant_id, entry_id, count(*) AS n FROM ledger_entries WHERE tenant_id IS NOT NULL AND entry_id IS NOT NULL GROUP BY ALL),
t AS (SELECT tenant_id, entry_id, count(*) AS n FROM ledger_loaded WHERE tenant_id IS NOT NULL AND entry_id IS NOT NULL GROUP BY ALL)
SELECT tenant_id, entry_id, 'missing' AS side, s.n AS rows FROM s WHERE NOT EXISTS (SELECT 1 FROM t WHERE t.tenant_id = s.tenant_id AND t.entry_id = s.entry_id)
UNION ALL
SELECT tenant_id, entry_id, 'extra', t.n FROM t WHERE NOT EXISTS (SELECT 1 FROM s WHERE t.tenant_id = s.tenant_id AND t.entry_id = s.entry_id)
