-- The ten largest monthly flows.
-- uses: mart_money_flow
SELECT row_number() OVER (ORDER BY round(gbp_volume, 2) DESC, focal_company_id, counterpart_id, direction, month)::INTEGER
           AS flow_rank,
       *
FROM mart_money_flow QUALIFY flow_rank <= 10
