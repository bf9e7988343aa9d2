-- Ids that repeat within a stream.
-- uses: live_facts
SELECT stream, fact_id, sum(copies)::BIGINT AS row_count, count(*) AS version_count
FROM (SELECT *, count(*) AS copies FROM live_facts GROUP BY ALL)
GROUP BY ALL HAVING sum(copies) > 1
