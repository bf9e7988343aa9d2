-- Points that do not end where the next one starts.
-- uses: neighbouring_points
SELECT currency, doc_id, point_no, rate_id, next_rate_id, if(next_from_ms > valid_till_ms, 'gap', 'overlap') AS issue,
       least(valid_till_ms, next_from_ms) AS from_ms, greatest(valid_till_ms, next_from_ms) AS till_ms
FROM neighbouring_points WHERE next_from_ms <> valid_till_ms
