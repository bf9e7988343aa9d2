-- The usable rate points.
-- uses: exported_points
SELECT currency, rate_id, valid_from_ms, valid_till_ms,
       make_timestamp(valid_from_ms * 1000) AS valid_from, make_timestamp(valid_till_ms * 1000) AS valid_till,
       rate, doc_id, point_no
FROM exported_points
WHERE valid_from_ms IS NOT NULL AND valid_till_ms IS NOT NULL AND isfinite(rate)
