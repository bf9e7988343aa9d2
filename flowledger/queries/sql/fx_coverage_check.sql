-- Instants that are unreadable or outside the rates' coverage.
-- uses: raw_facts, rate_coverage
SELECT stream || 's' AS table_name, count(one) AS row_count, count(one) - count(fx_instant_ms) AS no_instant,
       count(*) FILTER (fx_instant_ms < (SELECT from_ms FROM rate_coverage)) AS before_coverage,
       count(*) FILTER (fx_instant_ms >= (SELECT till_ms FROM rate_coverage)) AS after_coverage,
       min(fx_instant_ms) AS first_instant_ms, max(fx_instant_ms) AS last_instant_ms,
       (SELECT from_ms FROM rate_coverage) AS coverage_from_ms, (SELECT till_ms FROM rate_coverage) AS coverage_till_ms
FROM (VALUES ('deposit'), ('withdrawal'), ('fee')) s(stream)
LEFT JOIN (SELECT *, 1 AS one FROM raw_facts) USING (stream) GROUP BY stream
