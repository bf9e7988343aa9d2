-- The monthly flows with their provenance.
-- uses: monthly_flows
SELECT *,
       array_to_string(list_sort(['companies.json', 'groups.json', if(direction = 'inflow', 'deposits', 'withdrawals'),
                                  CASE WHEN gbp_fee_revenue > 0 THEN 'fees' END,
                                  CASE WHEN NOT counterpart_is_group THEN 'counterparty' END]), ',') AS source
FROM monthly_flows
