WITH spans AS (SELECT host, run_id, rel_id, slice, min(sampled_at) AS a, max(sampled_at) AS b FROM (SELECT DISTINCT * FROM copy_progress) GROUP BY ALL),
active AS (SELECT s.host, s.a AS moment, count(*) AS n FROM (SELECT DISTINCT host, a FROM spans) s JOIN spans t ON t.host = s.host AND s.a BETWEEN t.a AND t.b GROUP BY ALL),
peaks AS (SELECT host, n AS peak, moment AS peak_at FROM active QUALIFY row_number() OVER (PARTITION BY host ORDER BY n DESC, moment) = 1)
SELECT host, slices, peak, peak_at FROM peaks JOIN (SELECT host, count(*) AS slices FROM spans GROUP BY host) USING (host)
