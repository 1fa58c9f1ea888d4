WITH old AS (SELECT * FROM ledger_stats QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY collected_at DESC, stat_id DESC) = 1)
SELECT 'entry_id' AS column_name, any_value(o.null_frac) AS old_null_frac, count(*) FILTER (WHERE entry_id IS NULL) / nullif(count(e.created_at), 0) AS new_null_frac,
  any_value(o.n_distinct) AS old_n_distinct, count(DISTINCT entry_id) AS new_n_distinct, count(*) FILTER (WHERE entry_id < TRY_CAST(trim(o.min_value) AS DECIMAL(38,9)) OR entry_id > TRY_CAST(trim(o.max_value) AS DECIMAL(38,9))) AS outside_rows
FROM ledger_entries e LEFT JOIN old o ON o.column_name = 'entry_id'
UNION ALL
SELECT 'tenant_id' AS column_name, any_value(o.null_frac) AS old_null_frac, count(*) FILTER (WHERE tenant_id IS NULL) / nullif(count(e.created_at), 0) AS new_null_frac,
  any_value(o.n_distinct) AS old_n_distinct, count(DISTINCT tenant_id) AS new_n_distinct, count(*) FILTER (WHERE tenant_id < TRY_CAST(trim(o.min_value) AS DECIMAL(38,9)) OR tenant_id > TRY_CAST(trim(o.max_value) AS DECIMAL(38,9))) AS outside_rows
FROM ledger_entries e LEFT JOIN old o ON o.column_name = 'tenant_id'
UNION ALL
SELECT 'account_id' AS column_name, any_value(o.null_frac) AS old_null_frac, count(*) FILTER (WHERE account_id IS NULL) / nullif(count(e.created_at), 0) AS new_null_frac,
  any_value(o.n_distinct) AS old_n_distinct, count(DISTINCT account_id) AS new_n_distinct, count(*) FILTER (WHERE account_id < TRY_CAST(trim(o.min_value) AS DECIMAL(38,9)) OR account_id > TRY_CAST(trim(o.max_value) AS DECIMAL(38,9))) AS outside_rows
FROM ledger_entries e LEFT JOIN old o ON o.column_name = 'account_id'
UNION ALL
SELECT 'line_no' AS column_name, any_value(o.null_frac) AS old_null_frac, count(*) FILTER (WHERE line_no IS NULL) / nullif(count(e.created_at), 0) AS new_null_frac,
  any_value(o.n_distinct) AS old_n_distinct, count(DISTINCT line_no) AS new_n_distinct, count(*) FILTER (WHERE line_no < TRY_CAST(trim(o.min_value) AS DECIMAL(38,9)) OR line_no > TRY_CAST(trim(o.max_value) AS DECIMAL(38,9))) AS outside_rows
FROM ledger_entries e LEFT JOIN old o ON o.column_name = 'line_no'
UNION ALL
SELECT 'amount' AS column_name, any_value(o.null_frac) AS old_null_frac, count(*) FILTER (WHERE amount IS NULL) / nullif(count(e.created_at), 0) AS new_null_frac,
  any_value(o.n_distinct) AS old_n_distinct, count(DISTINCT amount) AS new_n_distinct, count(*) FILTER (WHERE amount < TRY_CAST(trim(o.min_value) AS DECIMAL(38,9)) OR amount > TRY_CAST(trim(o.max_value) AS DECIMAL(38,9))) AS outside_rows
FROM ledger_entries e LEFT JOIN old o ON o.column_name = 'amount'
UNION ALL
SELECT 'currency' AS column_name, any_value(o.null_frac) AS old_null_frac, count(*) FILTER (WHERE currency IS NULL) / nullif(count(e.created_at), 0) AS new_null_frac,
  any_value(o.n_distinct) AS old_n_distinct, count(DISTINCT currency) AS new_n_distinct, count(*) FILTER (WHERE currency < o.min_value OR currency > o.max_value) AS outside_rows
FROM ledger_entries e LEFT JOIN old o ON o.column_name = 'currency'
UNION ALL
SELECT 'status' AS column_name, any_value(o.null_frac) AS old_null_frac, count(*) FILTER (WHERE status IS NULL) / nullif(count(e.created_at), 0) AS new_null_frac,
  any_value(o.n_distinct) AS old_n_distinct, count(DISTINCT status) AS new_n_distinct, count(*) FILTER (WHERE status < o.min_value OR status > o.max_value) AS outside_rows
FROM ledger_entries e LEFT JOIN old o ON o.column_name = 'status'
UNION ALL
SELECT 'memo' AS column_name, any_value(o.null_frac) AS old_null_frac, count(*) FILTER (WHERE memo IS NULL) / nullif(count(e.created_at), 0) AS new_null_frac,
  any_value(o.n_distinct) AS old_n_distinct, count(DISTINCT memo) AS new_n_distinct, count(*) FILTER (WHERE memo < o.min_value OR memo > o.max_value) AS outside_rows
FROM ledger_entries e LEFT JOIN old o ON o.column_name = 'memo'
UNION ALL
SELECT 'created_at' AS column_name, any_value(o.null_frac) AS old_null_frac, count(*) FILTER (WHERE created_at IS NULL) / nullif(count(e.created_at), 0) AS new_null_frac,
  any_value(o.n_distinct) AS old_n_distinct, count(DISTINCT created_at) AS new_n_distinct, count(*) FILTER (WHERE created_at < TRY_CAST(trim(o.min_value) || '+00' AS TIMESTAMPTZ) OR created_at > TRY_CAST(trim(o.max_value) || '+00' AS TIMESTAMPTZ)) AS outside_rows
FROM ledger_entries e LEFT JOIN old o ON o.column_name = 'created_at'
UNION ALL
SELECT 'updated_at' AS column_name, any_value(o.null_frac) AS old_null_frac, count(*) FILTER (WHERE updated_at IS NULL) / nullif(count(e.created_at), 0) AS new_null_frac,
  any_value(o.n_distinct) AS old_n_distinct, count(DISTINCT updated_at) AS new_n_distinct, count(*) FILTER (WHERE updated_at < TRY_CAST(trim(o.min_value) || '+00' AS TIMESTAMPTZ) OR updated_at > TRY_CAST(trim(o.max_value) || '+00' AS TIMESTAMPTZ)) AS outside_rows
FROM ledger_entries e LEFT JOIN old o ON o.column_name = 'updated_at'
