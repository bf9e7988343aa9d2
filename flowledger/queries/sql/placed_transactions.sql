-- Promoted transactions with their fees, and their two ends or the first broken link.
-- uses: network_facts, mart_entity
SELECT t.stream, t.fact_id, t.gbp_amount, coalesce(f.fees, 0) AS fees,
       if(t.stream = 'deposit', 'Deposit', 'Withdrawal') AS fee_type,
       c.group_id AS focal_group_id, t.dc_id AS focal_company_id,
       coalesce(p.group_id, p.entity_id) AS counterpart_id, NOT p.is_standalone AS counterpart_is_group,
       if(t.stream = 'deposit', 'inflow', 'outflow') AS direction, date_trunc('month', t.fact_date)::DATE AS month,
       CASE WHEN c.entity_id IS NULL THEN 'unknown_company'
            WHEN cg.entity_id IS NULL THEN 'unknown_focal_group'
            WHEN p.entity_id IS NULL THEN 'unknown_counterparty'
            WHEN p.group_id IS NOT NULL AND pg.entity_id IS NULL THEN 'unknown_counterpart_group' END AS reason
FROM (SELECT * FROM network_facts WHERE stream <> 'fee') t
LEFT JOIN (SELECT link_id, fee_type, sum(gbp_amount) AS fees FROM network_facts WHERE stream = 'fee' GROUP BY ALL) f
       ON f.link_id = t.fact_id AND f.fee_type = if(t.stream = 'deposit', 'Deposit', 'Withdrawal')
LEFT JOIN mart_entity c ON c.entity_kind = 'company' AND c.entity_id = t.dc_id
LEFT JOIN mart_entity cg ON cg.entity_kind = 'group' AND cg.entity_id = c.group_id
LEFT JOIN mart_entity p ON p.entity_kind = 'counterparty' AND p.entity_id = t.counterparty_id
LEFT JOIN mart_entity pg ON pg.entity_kind = 'group' AND pg.entity_id = p.group_id
