-- Each accepted fact's price or reason.
-- uses: classified_feed_facts
SELECT fact_kind, fact_id, fx_instant_ms, CASE WHEN quarantine_reason IS NULL THEN fx_rate_id END AS fx_rate_id,
       CASE WHEN quarantine_reason IS NULL THEN fx_rate END AS fx_rate, gbp_amount, quarantine_reason
FROM classified_feed_facts
