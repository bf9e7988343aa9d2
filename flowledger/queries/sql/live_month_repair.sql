-- The flows of the restated batch facts and the feed facts that they leave room for.
-- uses: deposits_after_restatement as landed_deposits, merged_facts as network_facts, monthly_flows
SELECT * FROM monthly_flows
