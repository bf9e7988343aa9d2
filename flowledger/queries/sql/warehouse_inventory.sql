-- The rows that each main table should hold.
-- uses: curated_node
SELECT *, count(*) OVER (PARTITION BY layer) AS layer_tables
FROM (
    WITH streams AS (
        SELECT stream, coalesce(sum(copies), 0)::BIGINT AS live, count(copies) - count(quarantine_reason) AS promoted,
               count(quarantine_reason) AS quarantined
        FROM (VALUES ('deposit'), ('withdrawal'), ('fee')) s(stream) LEFT JOIN classified_facts USING (stream) GROUP BY stream)
    SELECT 'raw' AS layer, stream AS table_name, live AS row_count FROM streams WHERE stream <> 'fee'
    UNION ALL SELECT 'live', stream, live FROM streams
    UNION ALL SELECT 'live', 'counterparty', count(*) FROM counterparties
    UNION ALL SELECT unnest(['core', 'shape']), 'company', (SELECT count(*) FROM core_company)
    UNION ALL SELECT unnest(['core', 'shape']), 'corporate_group', (SELECT count(*) FROM core_corporate_group)
    UNION ALL SELECT 'core', 'exchange_rate', count(*) FROM core_exchange_rate
    UNION ALL SELECT 'core', stream || '_fx', live FROM streams
    UNION ALL SELECT 'shape', stream, promoted FROM streams
    UNION ALL SELECT 'shape', stream || '_quarantine', quarantined FROM streams
    UNION ALL SELECT 'data_mart', 'entity', count(*) FROM mart_entity
    UNION ALL SELECT 'data_mart', 'money_flow', count(*) FROM monthly_flows
    UNION ALL SELECT 'curated', 'node', count(*) FROM curated_node
    UNION ALL SELECT 'curated', 'edge', count(*) FROM monthly_flows)
