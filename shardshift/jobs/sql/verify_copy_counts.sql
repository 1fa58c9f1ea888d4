SELECT s.n AS source_rows, t.n AS target_rows, s.n = t.n AS ok
FROM (SELECT count(*) AS n FROM ledger_entries) s, (SELECT count(*) AS n FROM ledger_loaded) t
