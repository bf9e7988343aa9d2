-- The first message for each kind and id.
-- uses: feed_facts
SELECT fact_kind, fact_id, message_id, fx_instant_ms AS occurred_ms, currency, amount_ccy, dc_id, counterparty_id,
       fee_type, link_id, corrects_id
FROM feed_facts
