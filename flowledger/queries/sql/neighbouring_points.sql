-- Each rate point with the next one in time and the next one as delivered.
-- uses: core_exchange_rate
SELECT *, lead(valid_from_ms) OVER in_time AS next_from_ms, lead(rate_id) OVER in_time AS next_rate_id,
       lead(valid_from_ms) OVER (PARTITION BY currency ORDER BY doc_id, point_no) AS next_delivered_from_ms
FROM core_exchange_rate
WINDOW in_time AS (PARTITION BY currency ORDER BY valid_from_ms, doc_id, point_no)
