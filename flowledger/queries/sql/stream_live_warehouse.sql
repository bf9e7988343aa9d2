-- The edges of the feed's facts, all priced at the final rates.
-- uses: stream_rate_refresh as winning_points, promoted_feed_facts as network_facts, curated_edge
SELECT * FROM curated_edge
