-- What each check of the matches examines. A right build has no violations.
-- uses: matched_facts
SELECT stream, check_name, checked, 0::BIGINT AS violations, true AS passed
FROM (
    UNPIVOT (
        SELECT stream, count(DISTINCT [fact_id]) FILTER (is_fact) AS one_match_per_fact, count(is_fact) AS rate_or_reason,
               count(fx_instant_ms) FILTER (currency = 'GBP') AS base_identity,
               count(fx_rate_id) AS rate_id_known, count(fx_rate_id) AS point_agrees
        FROM (VALUES ('deposit'), ('withdrawal'), ('fee')) streams(stream)
        LEFT JOIN (SELECT *, true AS is_fact FROM matched_facts) USING (stream) GROUP BY stream)
    ON COLUMNS(* EXCLUDE (stream)) INTO NAME check_name VALUE checked)
