-- Rows in, out, quarantined and dropped at each stage.
-- uses: placed_transactions
SELECT stage, rows_in::BIGINT AS rows_in, rows_out::BIGINT AS rows_out, quarantined::BIGINT AS quarantined,
       dropped::BIGINT AS dropped, rows_in = rows_out + quarantined + dropped AS conserved
FROM (
    WITH streams AS (
        SELECT s.stream,
               (SELECT count(*) FROM raw_facts f WHERE f.stream = s.stream) AS delivered,
               (SELECT count(*) FROM live_facts f WHERE f.stream = s.stream) AS live,
               (SELECT count(*) FROM matched_facts f WHERE f.stream = s.stream) AS match_rows,
               (SELECT count(*) FROM classified_facts f WHERE f.stream = s.stream) AS versions,
               (SELECT count(*) FROM promoted_facts f WHERE f.stream = s.stream) AS promoted
        FROM (VALUES ('deposit'), ('withdrawal'), ('fee')) s(stream))
    SELECT 'bronze.raw.' || stream AS stage, delivered AS rows_in, live AS rows_out, delivered - live AS quarantined,
           0 AS dropped
    FROM streams WHERE stream <> 'fee'
    UNION ALL SELECT 'silver.core.' || stream || '_fx', live, match_rows, 0, 0 FROM streams
    UNION ALL SELECT 'silver.shape.' || stream, live, promoted, versions - promoted, live - versions FROM streams
    UNION ALL
    SELECT stage, count(doc_id), count(*) FILTER (is_current), count(doc_id) - count(entity_id),
           count(entity_id) FILTER (NOT is_current)
    FROM (VALUES ('companies', 'silver.core.company'), ('groups', 'silver.core.corporate_group')) s(source, stage)
    LEFT JOIN exported_records USING (source) GROUP BY stage
    UNION ALL
    SELECT 'silver.core.exchange_rate', count(*), (SELECT count(*) FROM core_exchange_rate),
           count(*) - (SELECT count(*) FROM core_exchange_rate), 0
    FROM exported_points
    UNION ALL
    SELECT 'gold.data_mart.entity',
           count(*) FILTER (entity_kind <> 'counterparty') + (SELECT count(*) FROM counterparties), count(*),
           (SELECT count(*) FROM (SELECT DISTINCT * FROM counterparties)) - count(*) FILTER (entity_kind = 'counterparty'),
           (SELECT count(*) FROM counterparties) - (SELECT count(*) FROM (SELECT DISTINCT * FROM counterparties))
    FROM mart_entity
    UNION ALL
    SELECT 'gold.data_mart.money_flow', count(*), count(*) - count(reason), count(reason), 0 FROM placed_transactions)
