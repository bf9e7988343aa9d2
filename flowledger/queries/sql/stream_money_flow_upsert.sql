-- The flows of the promoted feed facts alone.
-- uses: promoted_feed_facts as network_facts, monthly_flows
SELECT * FROM monthly_flows
