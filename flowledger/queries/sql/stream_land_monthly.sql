-- Messages per stream and month.
-- uses: feed_messages
SELECT if(intake = 'rejected', 'rejected', fact_kind) AS stream,
       if(intake = 'rejected', 'all', coalesce(strftime(occurred_at, '%Y-%m'), 'undated')) AS month_slice,
       count(*) AS message_count, count(DISTINCT fact_id) AS distinct_facts, max(message_id) AS last_message_id
FROM feed_messages GROUP BY ALL
