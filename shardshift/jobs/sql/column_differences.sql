WITH s AS (SELECT * FROM ledger_entries WHERE tenant_id IS NOT NULL AND entry_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY tenant_id, entry_id ORDER BY updated_at DESC NULLS LAST, status DESC NULLS LAST, account_id DESC NULLS LAST, line_no DESC NULLS LAST, amount DESC NULLS LAST, currency DESC NULLS LAST, memo DESC NULLS LAST, tags DESC NULLS LAST, meta DESC NULLS LAST, created_at DESC NULLS LAST) = 1),
t AS (SELECT * FROM ledger_loaded WHERE tenant_id IS NOT NULL AND entry_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY tenant_id, entry_id ORDER BY updated_at DESC NULLS LAST, status DESC NULLS LAST, account_id DESC NULLS LAST, line_no DESC NULLS LAST, amount DESC NULLS LAST, currency DESC NULLS LAST, memo DESC NULLS LAST, tags DESC NULLS LAST, meta DESC NULLS LAST, created_at DESC NULLS LAST) = 1)
SELECT 'account_id' AS column_name, count(*) AS compared, count(*) FILTER (WHERE s.account_id IS DISTINCT FROM t.account_id) AS differing,
  count(*) FILTER (WHERE s.account_id IS NULL AND t.account_id IS NOT NULL) AS source_null, count(*) FILTER (WHERE s.account_id IS NOT NULL AND t.account_id IS NULL) AS target_null FROM s JOIN t USING (tenant_id, entry_id)
UNION ALL
SELECT 'line_no' AS column_name, count(*) AS compared, count(*) FILTER (WHERE s.line_no IS DISTINCT FROM t.line_no) AS differing,
  count(*) FILTER (WHERE s.line_no IS NULL AND t.line_no IS NOT NULL) AS source_null, count(*) FILTER (WHERE s.line_no IS NOT NULL AND t.line_no IS NULL) AS target_null FROM s JOIN t USING (tenant_id, entry_id)
UNION ALL
SELECT 'amount' AS column_name, count(*) AS compared, count(*) FILTER (WHERE s.amount IS DISTINCT FROM t.amount) AS differing,
  count(*) FILTER (WHERE s.amount IS NULL AND t.amount IS NOT NULL) AS source_null, count(*) FILTER (WHERE s.amount IS NOT NULL AND t.amount IS NULL) AS target_null FROM s JOIN t USING (tenant_id, entry_id)
UNION ALL
SELECT 'currency' AS column_name, count(*) AS compared, count(*) FILTER (WHERE s.currency IS DISTINCT FROM t.currency) AS differing,
  count(*) FILTER (WHERE s.currency IS NULL AND t.currency IS NOT NULL) AS source_null, count(*) FILTER (WHERE s.currency IS NOT NULL AND t.currency IS NULL) AS target_null FROM s JOIN t USING (tenant_id, entry_id)
UNION ALL
SELECT 'status' AS column_name, count(*) AS compared, count(*) FILTER (WHERE s.status IS DISTINCT FROM t.status) AS differing,
  count(*) FILTER (WHERE s.status IS NULL AND t.status IS NOT NULL) AS source_null, count(*) FILTER (WHERE s.status IS NOT NULL AND t.status IS NULL) AS target_null FROM s JOIN t USING (tenant_id, entry_id)
UNION ALL
SELECT 'memo' AS column_name, count(*) AS compared, count(*) FILTER (WHERE s.memo IS DISTINCT FROM t.memo) AS differing,
  count(*) FILTER (WHERE s.memo IS NULL AND t.memo IS NOT NULL) AS source_null, count(*) FILTER (WHERE s.memo IS NOT NULL AND t.memo IS NULL) AS target_null FROM s JOIN t USING (tenant_id, entry_id)
UNION ALL
SELECT 'tags' AS column_name, count(*) AS compared, count(*) FILTER (WHERE s.tags IS DISTINCT FROM t.tags) AS differing,
  count(*) FILTER (WHERE s.tags IS NULL AND t.tags IS NOT NULL) AS source_null, count(*) FILTER (WHERE s.tags IS NOT NULL AND t.tags IS NULL) AS target_null FROM s JOIN t USING (tenant_id, entry_id)
UNION ALL
SELECT 'meta' AS column_name, count(*) AS compared, count(*) FILTER (WHERE s.meta IS DISTINCT FROM t.meta) AS differing,
  count(*) FILTER (WHERE s.meta IS NULL AND t.meta IS NOT NULL) AS source_null, count(*) FILTER (WHERE s.meta IS NOT NULL AND t.meta IS NULL) AS target_null FROM s JOIN t USING (tenant_id, entry_id)
UNION ALL
SELECT 'created_at' AS column_name, count(*) AS compared, count(*) FILTER (WHERE s.created_at IS DISTINCT FROM t.created_at) AS differing,
  count(*) FILTER (WHERE s.created_at IS NULL AND t.created_at IS NOT NULL) AS source_null, count(*) FILTER (WHERE s.created_at IS NOT NULL AND t.created_at IS NULL) AS target_null FROM s JOIN t USING (tenant_id, entry_id)
UNION ALL
SELECT 'updated_at' AS column_name, count(*) AS compared, count(*) FILTER (WHERE s.updated_at IS DISTINCT FROM t.updated_at) AS differing,
  count(*) FILTER (WHERE s.updated_at IS NULL AND t.updated_at IS NOT NULL) AS source_null, count(*) FILTER (WHERE s.updated_at IS NOT NULL AND t.updated_at IS NULL) AS target_null FROM s JOIN t USING (tenant_id, entry_id)
