-- The facts of the sheets and the inserted feed facts, by stream, month and fate.
-- uses: merged_facts as network_facts, mart_unmatched_facts
WITH facts AS (
    SELECT stream, fact_id, fact_date, gbp_amount, quarantine_reason, copies, 0 AS fed FROM classified_facts
    UNION ALL
    SELECT stream, fact_id, fact_date, gbp_amount, quarantine_reason, 0, 1
    FROM classified_feed_facts ANTI JOIN live_facts USING (stream, fact_id)),
fates AS (
    SELECT f.*, quarantine_reason IS NULL AS promoted, promoted AND u.reason IS NOT NULL AS unmatched,
           promoted AND NOT unmatched AS published
    FROM facts f LEFT JOIN mart_unmatched_facts u USING (stream, fact_id))
SELECT stream, if(stream = 'fee', 'all', coalesce(strftime(fact_date, '%Y-%m'), 'undated')) AS month_slice,
       sum(copies)::BIGINT AS sheet_count, sum(fed)::BIGINT AS feed_count,
       sum(greatest(copies - 1, 0))::BIGINT AS dropped_count, count(quarantine_reason) AS quarantined_count,
       count(*) FILTER (promoted) AS promoted_count, count(*) FILTER (unmatched) AS unmatched_count,
       if(stream = 'fee', NULL, count(*) FILTER (published)) AS published_count,
       sum(if(promoted, gbp_amount, 0)) AS gbp_promoted, sum(if(unmatched, gbp_amount, 0)) AS gbp_unmatched,
       sum(if(published, gbp_amount, 0)) AS gbp_published, true AS conserved
FROM fates GROUP BY stream, month_slice
