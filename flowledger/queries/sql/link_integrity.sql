-- How each key that points into another source resolves.
-- uses: raw_facts, core_company, core_corporate_group
WITH transactions AS (SELECT * FROM raw_facts WHERE stream <> 'fee')
SELECT link_name, count(one) - count(id) AS null_rows, count(id) FILTER (found) AS matched_rows,
       count(id) FILTER (found IS NOT TRUE) AS orphan_rows, count(DISTINCT id) FILTER (found) AS matched_ids,
       count(DISTINCT id) FILTER (found IS NOT TRUE) AS orphan_ids,
       CASE WHEN link_name = 'transaction_company'
            THEN (SELECT count(DISTINCT parent_group_id) FROM core_company
                  WHERE parent_group_id <> '' AND dc_id IN (SELECT dc_id FROM transactions)) END AS groups_reached
FROM (VALUES ('transaction_company'), ('transaction_counterparty'), ('fee_transaction'), ('counterparty_group'),
             ('counterparty_company'), ('company_group')) l(link_name)
LEFT JOIN (
    SELECT 'transaction_company' AS link_name, 1 AS one, dc_id AS id, dc_id IN (SELECT dc_id FROM core_company) AS found
    FROM transactions
    UNION ALL SELECT 'transaction_counterparty', 1, counterparty_id, counterparty_id IN (SELECT cp_id FROM counterparties)
    FROM transactions
    UNION ALL SELECT 'fee_transaction', 1, link_id, link_id IN (SELECT fact_id FROM transactions) FROM fees
    UNION ALL SELECT 'counterparty_group', 1, group_id, group_id IN (SELECT group_id FROM core_corporate_group)
    FROM counterparties
    UNION ALL SELECT 'counterparty_company', 1, dc_id, dc_id IN (SELECT dc_id FROM core_company) FROM counterparties
    UNION ALL SELECT 'company_group', 1, parent_group_id, parent_group_id IN (SELECT group_id FROM core_corporate_group)
    FROM core_company) USING (link_name)
GROUP BY link_name
