-- The feed facts that are priced.
-- uses: classified_feed_facts
SELECT * FROM classified_feed_facts WHERE quarantine_reason IS NULL
