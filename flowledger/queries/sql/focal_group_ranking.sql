-- Groups ranked by volume and by transacting companies.
-- uses: curated_edge
SELECT *, row_number() OVER (ORDER BY round(gbp_volume, 2) DESC, focal_group_id) AS volume_rank,
       row_number() OVER (ORDER BY company_count DESC, round(gbp_volume, 2) DESC, focal_group_id) AS company_rank
FROM (SELECT focal_group_id, display_name AS name,
             sum(gbp_volume) AS gbp_volume, sum(txn_count)::BIGINT AS txn_count, sum(gbp_fee_revenue) AS gbp_fee_revenue,
             count(DISTINCT focal_company_id) AS company_count
      FROM curated_edge JOIN core_corporate_group ON group_id = focal_group_id GROUP BY ALL)
