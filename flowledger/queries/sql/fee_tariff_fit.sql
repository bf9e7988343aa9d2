-- A least-squares line per stream and scheme, scored on December.
-- uses: promoted_facts
WITH examples AS (
    SELECT t.stream, t.scheme, t.gbp_amount AS x, coalesce(f.fees, 0) AS y, t.fact_date >= DATE '2025-12-01' AS held_out
    FROM promoted_facts t
    LEFT JOIN (SELECT link_id, fee_type, sum(gbp_amount) AS fees FROM promoted_facts WHERE stream = 'fee' GROUP BY ALL) f
           ON f.link_id = t.fact_id AND f.fee_type = if(t.stream = 'deposit', 'Deposit', 'Withdrawal')
    WHERE t.stream <> 'fee' AND t.gbp_amount > 0 AND t.scheme IS NOT NULL),
fits AS (
    SELECT stream, scheme, count(*) AS train_count, avg(y) AS mean_y,
           if(min(x) = max(x), avg(y), regr_intercept(y, x)) AS flat_fee_gbp,
           if(min(x) = max(x), 0, regr_slope(y, x)) AS fee_rate
    FROM examples WHERE NOT held_out GROUP BY ALL)
SELECT stream, scheme, train_count, count(x) AS test_count, flat_fee_gbp, fee_rate,
       avg(abs(y - flat_fee_gbp - fee_rate * x)) AS test_mae, avg(abs(y - mean_y)) AS baseline_mae
FROM fits LEFT JOIN (SELECT * FROM examples WHERE held_out) USING (stream, scheme) GROUP BY ALL
