-- Live facts with the rate in force, or the reason there is none.
-- uses: live_facts, winning_points, rate_coverage
SELECT * EXCLUDE (rate_id, rate),
       CASE WHEN fx_quarantine_reason IS NULL AND currency <> 'GBP' THEN rate_id END AS fx_rate_id,
       CASE WHEN fx_quarantine_reason IS NULL THEN if(currency = 'GBP', 1, rate) END AS fx_rate
FROM (
    SELECT f.*, p.rate_id, p.rate, p.valid_from_ms,
           CASE WHEN f.currency IS NULL THEN 'fx_missing_currency'
                WHEN f.fx_instant_ms IS NULL THEN 'fx_missing_instant'
                WHEN f.currency = 'GBP' THEN NULL
                WHEN f.currency NOT IN (SELECT currency FROM winning_points) THEN 'fx_unknown_currency'
                WHEN f.fx_instant_ms < (SELECT from_ms FROM rate_coverage)
                  OR f.fx_instant_ms >= (SELECT till_ms FROM rate_coverage) THEN 'fx_out_of_coverage'
                WHEN f.fx_instant_ms < p.valid_till_ms THEN NULL
                ELSE 'fx_no_rate_point' END AS fx_quarantine_reason
    FROM live_facts f ASOF LEFT JOIN winning_points p ON f.currency = p.currency AND f.fx_instant_ms >= p.valid_from_ms)
