-- Each company's totals beside those of its group.
-- uses: curated_edge
SELECT *, sum(gbp_volume) OVER (PARTITION BY focal_group_id) AS group_volume,
       (sum(txn_count) OVER (PARTITION BY focal_group_id))::BIGINT AS group_txn_count,
       row_number() OVER (PARTITION BY focal_group_id ORDER BY round(gbp_volume, 2) DESC, focal_company_id)::INTEGER
           AS rank_in_group
FROM (SELECT focal_group_id, focal_company_id, focal_company_name,
             sum(gbp_volume) AS gbp_volume, sum(txn_count)::BIGINT AS txn_count, sum(gbp_fee_revenue) AS gbp_fee_revenue
      FROM curated_edge GROUP BY ALL)
