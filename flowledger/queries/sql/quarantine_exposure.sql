-- Quarantined facts and amounts per stream, month, reason and currency.
-- uses: shape_quarantine
SELECT stream, date_trunc('month', fact_date)::DATE AS month, quarantine_reason, currency,
       count(*) AS fact_count, sum(amount_ccy) AS amount_ccy
FROM shape_quarantine GROUP BY ALL
