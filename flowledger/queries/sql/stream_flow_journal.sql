-- Placed feed transactions by their day of arrival, and fees by the day on which the later of the two arrived.
-- uses: merged_facts as network_facts, placed_transactions
WITH placed AS (
    SELECT p.*, message_id, received_at FROM placed_transactions p JOIN network_facts USING (stream, fact_id)
    WHERE reason IS NULL
),
postings AS (
    SELECT *, received_at AS posted_at, gbp_amount AS volume, 1 AS txns, 0::DOUBLE AS fee FROM placed
    UNION ALL
    SELECT t.*, if(t.message_id IS NULL OR f.message_id > t.message_id, f.received_at, t.received_at), 0, 0, f.gbp_amount
    FROM placed t JOIN network_facts f ON f.stream = 'fee' AND f.link_id = t.fact_id AND f.fee_type = t.fee_type
)
SELECT posted_at::DATE AS received_on, focal_group_id, focal_company_id, counterpart_id, direction, month,
       sum(volume) AS volume_added, sum(txns)::BIGINT AS txns_added, sum(fee) AS fee_revenue_added
FROM postings WHERE posted_at IS NOT NULL GROUP BY ALL
