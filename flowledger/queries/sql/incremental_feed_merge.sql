-- The flows of the batch facts and the inserted feed facts together.
-- uses: merged_facts as network_facts, monthly_flows
SELECT * FROM monthly_flows
