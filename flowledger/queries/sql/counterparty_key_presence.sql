-- Counterparties by the keys they carry.
SELECT count(*) AS row_count, count(group_id) AS with_group, count(dc_id) AS with_company,
       count(group_id || dc_id) AS with_both, count(*) - count(coalesce(group_id, dc_id)) AS with_neither,
       count(DISTINCT cp_vertical) AS distinct_verticals
FROM counterparties
