-- The accepted messages, under the names that batch facts have.
-- uses: feed_messages
SELECT *, fact_kind AS stream, occurred_at::DATE AS fact_date,
       epoch_ms(date_trunc('millisecond', occurred_at)) AS fx_instant_ms
FROM feed_messages WHERE intake = 'accepted'
