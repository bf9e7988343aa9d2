-- Each currency's series in figures.
-- uses: neighbouring_points
SELECT currency, count(*) AS points, make_timestamp(min(valid_from_ms) * 1000)::DATE AS first_date,
       make_timestamp(max(valid_till_ms) * 1000)::DATE AS last_date, min(rate) AS rate_min, max(rate) AS rate_max,
       count(*) FILTER (next_from_ms > valid_till_ms) AS gaps,
       count(*) FILTER (next_from_ms < valid_till_ms) AS "overlaps",
       count(*) FILTER (next_delivered_from_ms < valid_from_ms) = 0 AS pre_sorted
FROM neighbouring_points GROUP BY ALL
