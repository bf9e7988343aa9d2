-- The promoted facts that rest on each rate point.
-- uses: promoted_facts
SELECT currency, rate_id, valid_from_ms, valid_till_ms, rate, count(*) AS fact_count, sum(gbp_amount) AS gbp_amount,
       min(fx_instant_ms) AS first_instant_ms, max(fx_instant_ms) AS last_instant_ms,
       count(*) FILTER (fx_rate <> rate OR fx_instant_ms < valid_from_ms OR fx_instant_ms >= valid_till_ms) AS violations
FROM promoted_facts JOIN winning_points USING (currency, valid_from_ms)
WHERE currency <> 'GBP' GROUP BY ALL
