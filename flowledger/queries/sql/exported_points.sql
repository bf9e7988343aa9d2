-- Every tuple of the accepted rate documents, faulty ones included.
-- uses: classified_documents
SELECT currency, doc_id, point_no::BIGINT AS point_no,
       try_cast(point[list_position(field_order, 'rateId')] AS BIGINT) AS rate_id,
       try_cast(point[list_position(field_order, 'validFromEpochMs')] AS BIGINT) AS valid_from_ms,
       try_cast(point[list_position(field_order, 'validTillEpochMs')] AS BIGINT) AS valid_till_ms,
       try_cast(trim(trim(point[list_position(field_order, 'rateStr')]), '"') AS DOUBLE) AS rate
FROM (
    SELECT doc_id, field_order, currency, unnest(points) AS point, generate_subscripts(points, 1) AS point_no
    FROM (
        SELECT doc_id, field_order, currency, from_json(series -> '$.points', '[["VARCHAR"]]') AS points
        FROM (SELECT doc_id, body ->> '$.meta.tuple.fieldOrder[*]' AS field_order,
                     unnest(json_keys(body, '$.rates.series')) AS currency,
                     unnest(json_extract(body, '$.rates.series.*')) AS series
              FROM classified_documents WHERE source = 'rates')))
