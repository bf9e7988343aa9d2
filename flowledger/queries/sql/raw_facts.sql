-- All deposits, withdrawals and fees under common names, with their instants.
-- uses: landed_deposits
SELECT *, transaction_id AS fact_id, tx_date::DATE AS fact_date, tx_currency AS currency, tx_value_ccy AS amount_ccy,
       CASE WHEN regexp_full_match(tx_time, '([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?')
            THEN epoch_ms(tx_date::DATE + try_cast(left(tx_time, 12) AS TIME)) END AS fx_instant_ms
FROM (SELECT 'deposit' AS stream, * FROM landed_deposits
      UNION ALL BY NAME SELECT 'withdrawal' AS stream, * FROM withdrawals)
UNION ALL BY NAME
SELECT 'fee' AS stream, *, fee_id AS fact_id, fee_date::DATE AS fact_date, fee_currency AS currency,
       fee_amount_ccy AS amount_ccy, epoch_ms(date_trunc('millisecond', fee_date)) AS fx_instant_ms
FROM fees
