-- The live transactions.
-- uses: live_facts
SELECT stream, transaction_id, booking_entity, transaction_type, dc_id, account_id, fact_date AS tx_date, tx_time,
       tx_currency, tx_value_ccy, counterparty_id, tx_month, scheme
FROM live_facts WHERE stream <> 'fee'
