-- Feed facts with their GBP amount or their quarantine reason.
-- uses: matched_feed_facts
SELECT *, amount_ccy * fx_rate AS gbp_amount,
       coalesce(fx_quarantine_reason, CASE WHEN amount_ccy IS NULL THEN 'amount_missing' END) AS quarantine_reason
FROM matched_feed_facts
