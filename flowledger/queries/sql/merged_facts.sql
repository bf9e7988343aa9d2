-- The promoted batch facts, and the promoted feed facts whose id no live fact has.
-- uses: promoted_facts, promoted_feed_facts
SELECT * FROM promoted_facts
UNION ALL BY NAME
SELECT * FROM promoted_feed_facts ANTI JOIN live_facts USING (stream, fact_id)
