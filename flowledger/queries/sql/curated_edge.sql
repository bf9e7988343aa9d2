-- The flows as directed, labelled edges.
-- uses: mart_money_flow
SELECT if(direction = 'inflow', counterpart_id, focal_group_id) AS source_node_id,
       if(direction = 'inflow', focal_group_id, counterpart_id) AS target_node_id,
       direction, focal_group_id, focal_company_id, legal_name AS focal_company_name, counterpart_id,
       counterpart_is_group, month, year(month)::INTEGER AS year, gbp_volume, txn_count, gbp_fee_revenue, source
FROM mart_money_flow JOIN core_company ON dc_id = focal_company_id
