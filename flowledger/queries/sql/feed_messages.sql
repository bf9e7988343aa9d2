-- Each payment message once: rejected, resent, or the first with its key.
SELECT *,
       CASE WHEN (fact_id IS NOT NULL AND fact_kind IN ('deposit', 'withdrawal', 'fee')) IS NOT TRUE THEN 'rejected'
            WHEN message_id > min(message_id) OVER (PARTITION BY fact_kind, fact_id) THEN 'resent'
            ELSE 'accepted' END AS intake
FROM (SELECT DISTINCT * FROM payment_feed)
