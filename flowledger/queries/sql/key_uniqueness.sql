-- Whether each source's key is filled and unique.
-- uses: raw_facts, exported_records
SELECT source, count(one) AS row_count, count(one) - count(id) AS null_keys, count(DISTINCT id) AS distinct_keys,
       count(one) - count(DISTINCT id) - (count(one) > count(id))::INTEGER AS duplicate_rows,
       count(one) = count(DISTINCT id) AS is_clean_key
FROM (VALUES ('deposits'), ('withdrawals'), ('fees'), ('counterparties'), ('companies'), ('groups')) s(source)
LEFT JOIN (SELECT stream || 's' AS source, fact_id AS id, 1 AS one FROM raw_facts
           UNION ALL SELECT 'counterparties', cp_id, 1 FROM counterparties
           UNION ALL SELECT source, entity_id, 1 FROM exported_records) USING (source)
GROUP BY source
