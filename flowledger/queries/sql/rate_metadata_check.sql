-- What each accepted rate document declares, and whether that is right.
-- uses: classified_documents
SELECT doc_id, body ->> '$.meta.base' AS base_currency, body ->> '$.meta.direction' AS rate_direction,
       (body ->> '$.meta.coverage.fromEpochMs')::BIGINT AS coverage_from_ms,
       (body ->> '$.meta.coverage.tillEpochMs')::BIGINT AS coverage_till_ms,
       (body ->> '$.meta.currencyCount')::BIGINT AS declared_currencies, len(codes) AS found_currencies,
       declared_currencies IS NOT DISTINCT FROM found_currencies AS currency_count_matches,
       list_contains(codes, 'GBP') AS has_gbp_series,
       concat_ws('|', if(list_contains(fields, 'rateId'), NULL, 'rateId'),
                      if(list_contains(fields, 'validFromEpochMs'), NULL, 'validFromEpochMs'),
                      if(list_contains(fields, 'validTillEpochMs'), NULL, 'validTillEpochMs'),
                      if(list_contains(fields, 'rateStr'), NULL, 'rateStr')) AS missing_fields,
       coalesce(base_currency = 'GBP' AND rate_direction = 'source_to_base', false)
           AND currency_count_matches AND NOT has_gbp_series AND missing_fields = '' AS passed
FROM (
    SELECT *, coalesce(list_distinct(json_keys(body, '$.rates.series')), []) AS codes,
           body ->> '$.meta.tuple.fieldOrder[*]' AS fields
    FROM classified_documents WHERE source = 'rates' AND status = 'accepted')
