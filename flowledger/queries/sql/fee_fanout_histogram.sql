-- Transaction ids by their number of fees.
SELECT fees_per_txn, count(*) AS num_transactions
FROM (SELECT count(*) AS fees_per_txn FROM fees
      WHERE link_id IN (SELECT transaction_id FROM deposits UNION SELECT transaction_id FROM withdrawals)
      GROUP BY link_id)
GROUP BY ALL
