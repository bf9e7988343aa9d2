-- The deposits with September replaced by its second delivery.
SELECT * FROM deposits WHERE strftime(tx_date, '%Y-%m') IS DISTINCT FROM '2025-09'
UNION ALL BY NAME
SELECT * FROM restated_deposits WHERE strftime(tx_date, '%Y-%m') = '2025-09'
