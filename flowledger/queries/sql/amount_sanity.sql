-- Null, zero and negative amounts, and the extremes.
-- uses: raw_facts
SELECT stream || 's' AS table_name, count(one) AS row_count, count(one) - count(amount_ccy) AS null_count,
       count(*) FILTER (amount_ccy = 0) AS zero_count, count(*) FILTER (amount_ccy < 0) AS negative_count,
       min(amount_ccy) AS min_amount, max(amount_ccy) AS max_amount
FROM (VALUES ('deposit'), ('withdrawal'), ('fee')) s(stream)
LEFT JOIN (SELECT *, 1 AS one FROM raw_facts) USING (stream) GROUP BY stream
