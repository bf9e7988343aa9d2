-- One match row per live fact.
-- uses: matched_facts
SELECT stream, fact_id, fx_instant_ms, fx_rate_id, fx_rate, fx_quarantine_reason FROM matched_facts
