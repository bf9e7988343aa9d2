-- Groups ranked by the other groups on their map.
-- uses: star_map_arrows
SELECT *, row_number() OVER (ORDER BY circle_count DESC, round(shown_volume, 2) DESC, focal_group_id) AS connected_rank
FROM (SELECT focal_group_id, count(DISTINCT counterpart_id) AS shown_counterparts,
             count(DISTINCT counterpart_id) FILTER (counterpart_is_group AND counterpart_id <> focal_group_id)
                 AS circle_count,
             sum(gbp_volume) AS shown_volume
      FROM star_map_arrows GROUP BY ALL)
