-- The facts that fell into a rate gap, matched against the final rates.
-- uses: classified_facts, stream_rate_refresh
SELECT f.stream, f.fact_id, f.currency, f.fx_instant_ms,
       CASE WHEN (f.fx_instant_ms < p.valid_till_ms) IS NOT TRUE THEN 'fx_no_rate_point'
            WHEN f.amount_ccy IS NULL THEN 'amount_missing' ELSE 'repriced' END AS outcome,
       CASE WHEN outcome = 'repriced' THEN p.rate_id END AS fx_rate_id,
       CASE WHEN outcome = 'repriced' THEN p.rate END AS fx_rate,
       CASE WHEN outcome = 'repriced' THEN f.amount_ccy * p.rate END AS gbp_amount
FROM (SELECT * FROM classified_facts WHERE quarantine_reason = 'fx_no_rate_point') f
ASOF LEFT JOIN stream_rate_refresh p ON f.currency = p.currency AND f.fx_instant_ms >= p.valid_from_ms
