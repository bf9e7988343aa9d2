-- Count, median and maximum of amounts per table and currency.
-- uses: raw_facts
SELECT stream || 's' AS table_name, currency, count(amount_ccy) AS amount_count, median(amount_ccy) AS median_amount,
       max(amount_ccy) AS max_amount
FROM raw_facts WHERE currency IS NOT NULL GROUP BY ALL
