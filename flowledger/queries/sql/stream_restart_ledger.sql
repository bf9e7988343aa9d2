-- Messages by outcome, as an undisturbed run counts them.
-- uses: classified_feed_facts
SELECT stream, coalesce(quarantine_reason, 'promoted') AS outcome, count(*) AS message_count,
       sum(gbp_amount) AS gbp_amount
FROM classified_feed_facts GROUP BY ALL
UNION ALL
SELECT if(intake = 'rejected', 'unknown', fact_kind), intake, count(*), NULL
FROM feed_messages WHERE intake <> 'accepted' GROUP BY 1, 2
