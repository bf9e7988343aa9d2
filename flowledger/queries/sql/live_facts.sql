-- All fees, and the transactions dated in the period.
-- uses: raw_facts
SELECT * FROM raw_facts WHERE stream = 'fee' OR fact_date BETWEEN DATE '2025-07-01' AND DATE '2025-12-31'
