-- The flows of a fresh build from the restated deposits.
-- uses: deposits_after_restatement as landed_deposits, monthly_flows
SELECT * FROM monthly_flows
