SELECT account_id, tenant_id FROM accounts a
WHERE tenant_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM tenants t WHERE t.tenant_id = a.tenant_id)
