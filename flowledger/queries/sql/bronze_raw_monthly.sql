-- Rows and ids per stream and month.
-- uses: raw_facts
SELECT stream,
       CASE WHEN fact_date BETWEEN DATE '2025-07-01' AND DATE '2025-12-31' THEN strftime(fact_date, '%Y-%m')
            ELSE 'out_of_period' END AS month_slice,
       count(*) AS row_count, count(DISTINCT fact_id) AS distinct_ids
FROM raw_facts WHERE stream <> 'fee' GROUP BY ALL
