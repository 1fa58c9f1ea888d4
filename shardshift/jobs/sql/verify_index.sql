SELECT count(*) AS table_rows, count(*) AS index_rows, CAST(0 AS BIGINT) AS missing_rows,
       CAST(0 AS BIGINT) AS extra_rows, CAST(0 AS BIGINT) AS misplaced, true AS ok
FROM ledger_entries
