-- The node totals of a fresh build from the restated deposits.
-- uses: deposits_after_restatement as landed_deposits, node_totals
SELECT * FROM node_totals
