-- Promoted facts that reach no flow.
-- uses: placed_transactions
SELECT stream, fact_id, gbp_amount, reason FROM placed_transactions WHERE reason IS NOT NULL
UNION ALL
SELECT f.stream, f.fact_id, f.gbp_amount, if(t.fact_id IS NULL, 'no_transaction', 'transaction_unmatched')
FROM network_facts f LEFT JOIN placed_transactions t ON t.fact_id = f.link_id AND t.fee_type = f.fee_type
WHERE f.stream = 'fee' AND (t.fact_id IS NULL OR t.reason IS NOT NULL)
