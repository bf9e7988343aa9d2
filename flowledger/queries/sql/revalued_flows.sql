-- The flows of a fresh build at the final rates.
-- uses: stream_rate_refresh as winning_points, monthly_flows
SELECT * EXCLUDE (counterpart_is_group) FROM monthly_flows
