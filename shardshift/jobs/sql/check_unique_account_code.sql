SELECT tenant_id, account_code, count(*) AS rows FROM accounts WHERE tenant_id IS NOT NULL AND account_code IS NOT NULL
GROUP BY ALL HAVING count(*) > 1
