-- Placed transactions summed per company, counterpart, direction and month.
-- uses: placed_transactions
SELECT focal_group_id, focal_company_id, counterpart_id, counterpart_is_group, direction, month,
       sum(gbp_amount) AS gbp_volume, count(*) AS txn_count, sum(fees) AS gbp_fee_revenue
FROM placed_transactions WHERE reason IS NULL GROUP BY ALL
