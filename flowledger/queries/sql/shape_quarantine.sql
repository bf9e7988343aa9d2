-- The quarantined facts.
-- uses: classified_facts
SELECT stream, fact_id, fact_date, currency, amount_ccy, quarantine_reason
FROM classified_facts WHERE quarantine_reason IS NOT NULL
