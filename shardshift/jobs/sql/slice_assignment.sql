SELECT entry_id, tenant_id, CAST(CASE WHEN tenant_id IS NULL THEN 0 ELSE (('0x' || substr(md5(CAST(tenant_id AS VARCHAR)), 1, 4))::INTEGER) % 4 END AS INTEGER) AS slice FROM ledger_entries
