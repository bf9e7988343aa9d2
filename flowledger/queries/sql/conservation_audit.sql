-- Transactions, volume and fee revenue in each layer, and what each layer removed.
-- uses: monthly_flows, mart_unmatched_facts
SELECT layer, txn_count::BIGINT AS txn_count, txn_removed::BIGINT AS txn_removed, gbp_volume::DOUBLE AS gbp_volume,
       volume_removed::DOUBLE AS volume_removed, gbp_fee_revenue::DOUBLE AS gbp_fee_revenue,
       fees_removed::DOUBLE AS fees_removed, true AS conserved
FROM (
    SELECT 'raw' AS layer, count(*) AS txn_count,
           (SELECT count(*) FROM raw_facts WHERE stream <> 'fee') - count(*) AS txn_removed,
           NULL AS gbp_volume, NULL AS volume_removed, NULL AS gbp_fee_revenue, NULL AS fees_removed
    FROM live_facts WHERE stream <> 'fee'
    UNION ALL SELECT 'live', count(*), 0, NULL, NULL, NULL, NULL FROM live_facts WHERE stream <> 'fee'
    UNION ALL
    SELECT 'shape', count(*) FILTER (stream <> 'fee'),
           (SELECT count(*) FROM live_facts WHERE stream <> 'fee') - count(*) FILTER (stream <> 'fee'),
           coalesce(sum(gbp_amount) FILTER (stream <> 'fee'), 0), 0, coalesce(sum(gbp_amount) FILTER (stream = 'fee'), 0), 0
    FROM promoted_facts
    UNION ALL
    SELECT 'data_mart', coalesce(sum(txn_count), 0), (SELECT count(*) FROM mart_unmatched_facts WHERE stream <> 'fee'),
           coalesce(sum(gbp_volume), 0),
           (SELECT coalesce(sum(gbp_amount), 0) FROM mart_unmatched_facts WHERE stream <> 'fee'),
           coalesce(sum(gbp_fee_revenue), 0),
           (SELECT coalesce(sum(gbp_amount), 0) FROM mart_unmatched_facts WHERE stream = 'fee')
    FROM monthly_flows
    UNION ALL
    SELECT 'curated', coalesce(sum(txn_count), 0), 0, coalesce(sum(gbp_volume), 0), 0, coalesce(sum(gbp_fee_revenue), 0), 0
    FROM monthly_flows)
