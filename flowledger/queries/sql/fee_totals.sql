-- GBP fees per linked id and fee type.
-- uses: promoted_facts
SELECT link_id, fee_type, count(*) AS fee_count, sum(gbp_amount) AS fee_gbp,
       min(fact_date) AS first_fee_date, max(fact_date) AS last_fee_date
FROM promoted_facts WHERE stream = 'fee' AND link_id IS NOT NULL AND fee_type IS NOT NULL GROUP BY ALL
