-- The promoted facts in GBP.
-- uses: promoted_facts
SELECT stream, fact_id, fact_date, currency, amount_ccy, fx_rate_id, fx_rate, gbp_amount FROM promoted_facts
