-- The facts without a rate point, per stretch from the end of the point before them to the next start.
-- uses: classified_facts, winning_points
SELECT f.currency, greatest(p.valid_from_ms, p.valid_till_ms) AS from_ms, p.till_ms,
       count(*) AS fact_count, sum(f.amount_ccy) AS amount_ccy
FROM classified_facts f
LEFT JOIN (SELECT *, lead(valid_from_ms) OVER (PARTITION BY currency ORDER BY valid_from_ms) AS till_ms
           FROM winning_points) p USING (currency, valid_from_ms)
WHERE f.quarantine_reason = 'fx_no_rate_point' GROUP BY ALL
