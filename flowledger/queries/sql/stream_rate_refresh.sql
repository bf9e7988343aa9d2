-- The exported points overlaid with the latest usable message for each start.
-- uses: last_exported_points
WITH latest AS (
    SELECT *, try_cast(trim(trim(rate_str), '"') AS DOUBLE) AS rate FROM rate_feed
    WHERE currency IS NOT NULL AND valid_from_ms IS NOT NULL AND valid_till_ms IS NOT NULL AND isfinite(rate)
    QUALIFY row_number() OVER (PARTITION BY currency, valid_from_ms ORDER BY message_id DESC) = 1)
SELECT currency, valid_from_ms, m.valid_till_ms, m.rate_id, m.rate, if(p.doc_id IS NULL, 'added', 'revised') AS origin
FROM latest m LEFT JOIN last_exported_points p USING (currency, valid_from_ms)
UNION ALL
SELECT currency, valid_from_ms, valid_till_ms, rate_id, rate, 'export'
FROM last_exported_points ANTI JOIN latest USING (currency, valid_from_ms)
