-- The span of each fact table's dates, and its month labels.
-- uses: raw_facts
SELECT stream || 's' AS table_name, min(fact_date) AS first_date, max(fact_date) AS last_date,
       count(one) - count(fact_date) AS null_dates,
       count(*) FILTER (fact_date NOT BETWEEN DATE '2025-07-01' AND DATE '2025-12-31') AS out_of_period,
       CASE WHEN stream <> 'fee' THEN coalesce(string_agg(DISTINCT tx_month, '|' ORDER BY tx_month), '') END
           AS month_labels,
       CASE WHEN stream <> 'fee' THEN count(*) FILTER (tx_month <> strftime(fact_date, '%Y-%m')) END AS mislabelled
FROM (VALUES ('deposit'), ('withdrawal'), ('fee')) s(stream)
LEFT JOIN (SELECT *, 1 AS one FROM raw_facts) USING (stream) GROUP BY stream
