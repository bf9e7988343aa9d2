-- Monthly totals by how late each fact arrived.
-- uses: classified_feed_facts
SELECT fact_kind, month, count(*) FILTER (on_time) AS on_time_count,
       count(*) FILTER (in_window AND NOT on_time) AS revision_count,
       count(corrects_id) FILTER (in_window AND NOT on_time) AS correction_count,
       count(*) FILTER (NOT in_window) AS too_late_count,
       sum(if(on_time, gbp_amount, 0)) AS gbp_at_close, sum(if(in_window, gbp_amount, 0)) AS gbp_final,
       sum(if(in_window, 0, gbp_amount)) AS gbp_too_late
FROM (SELECT *, date_trunc('month', fact_date)::DATE AS month, received_at < month + INTERVAL 1 MONTH AS on_time,
             received_at < month + INTERVAL 1 MONTH + INTERVAL 7 DAY AS in_window
      FROM classified_feed_facts WHERE quarantine_reason IS NULL)
GROUP BY ALL
