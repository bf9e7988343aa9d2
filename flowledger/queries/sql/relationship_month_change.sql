-- Each relationship's month beside the month before.
-- uses: monthly_flows
WITH active AS (
    SELECT focal_group_id, counterpart_id, month, sum(gbp_volume) AS volume, sum(txn_count)::BIGINT AS txns,
           min(month) OVER (PARTITION BY focal_group_id, counterpart_id) AS first_month
    FROM monthly_flows GROUP BY focal_group_id, counterpart_id, month)
SELECT focal_group_id, counterpart_id, month,
       CASE WHEN this.txns IS NULL THEN 'lapsed' WHEN earlier.txns IS NOT NULL THEN 'continuing'
            WHEN month = this.first_month THEN 'new' ELSE 'returned' END AS status,
       coalesce(this.volume, 0) AS gbp_volume, coalesce(this.txns, 0) AS txn_count,
       coalesce(earlier.volume, 0) AS previous_volume, coalesce(earlier.txns, 0) AS previous_txn_count
FROM active this
FULL JOIN (SELECT * REPLACE ((month + INTERVAL 1 MONTH)::DATE AS month) FROM active) earlier
     USING (focal_group_id, counterpart_id, month)
WHERE month <= DATE '2025-12-01'
