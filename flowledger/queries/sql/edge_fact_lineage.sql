-- Every promoted fact that reaches an edge, with that edge and its rate point.
-- uses: placed_transactions
SELECT f.stream, f.fact_id, t.fact_id AS transaction_id, own.counterparty_id, t.focal_group_id, t.focal_company_id,
       t.counterpart_id, t.direction, t.month, f.fact_date, f.currency, f.amount_ccy, f.fx_rate_id, f.fx_rate,
       p.valid_from_ms, p.valid_till_ms, f.gbp_amount
FROM network_facts f
JOIN placed_transactions t ON t.fact_id = if(f.stream = 'fee', f.link_id, f.fact_id)
                          AND if(f.stream = 'fee', t.fee_type = f.fee_type, t.stream = f.stream)
JOIN network_facts own ON own.stream = t.stream AND own.fact_id = t.fact_id
LEFT JOIN winning_points p ON p.currency = f.currency AND p.valid_from_ms = f.valid_from_ms AND p.currency <> 'GBP'
WHERE t.reason IS NULL
