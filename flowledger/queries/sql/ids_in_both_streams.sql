-- Ids used by both deposits and withdrawals.
SELECT *
FROM (SELECT transaction_id, count(*) AS deposit_rows FROM deposits GROUP BY ALL)
JOIN (SELECT transaction_id, count(*) AS withdrawal_rows FROM withdrawals GROUP BY ALL) USING (transaction_id)
