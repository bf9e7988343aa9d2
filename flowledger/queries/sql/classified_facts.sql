-- Distinct live facts with their copies and, if any, their quarantine reason.
-- uses: matched_facts
SELECT *, amount_ccy * fx_rate AS gbp_amount,
       CASE WHEN fact_id IS NULL OR count(*) OVER (PARTITION BY stream, fact_id) > 1 THEN 'bad_key'
            WHEN fx_quarantine_reason IS NOT NULL THEN fx_quarantine_reason
            WHEN amount_ccy IS NULL THEN 'amount_missing' END AS quarantine_reason
FROM (SELECT *, count(*) AS copies FROM matched_facts GROUP BY ALL)
