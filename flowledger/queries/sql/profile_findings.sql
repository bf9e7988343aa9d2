-- The findings of the profiles, with the action for each.
-- uses: ids_in_both_streams, counterparty_key_presence, rate_series_summary, attribute_shape_tally
-- uses: link_integrity, unpriced_currencies, fx_coverage_check, amount_sanity
SELECT finding, coalesce(affected, 0)::BIGINT AS affected, action
FROM (
    SELECT 'column_order' AS finding, count(*) AS affected, 'keep' AS action
    FROM (SELECT column_name FROM (DESCRIBE deposits)) d POSITIONAL JOIN (SELECT column_name FROM (DESCRIBE withdrawals)) w
    WHERE d.column_name IS DISTINCT FROM w.column_name
    UNION ALL SELECT 'ids_in_both_streams', count(*), 'keep' FROM ids_in_both_streams
    UNION ALL SELECT 'standalone_counterparties', with_neither, 'keep' FROM counterparty_key_presence
    UNION ALL SELECT 'unsorted_rate_series', count(*), 'keep' FROM rate_series_summary WHERE NOT pre_sorted
    UNION ALL SELECT 'mixed_group_attributes', count(DISTINCT attr_name), 'keep'
    FROM attribute_shape_tally WHERE is_mixed AND entity_kind = 'group'
    UNION ALL SELECT 'unlinked_fees', null_rows + orphan_rows, 'quarantine'
    FROM link_integrity WHERE link_name = 'fee_transaction'
    UNION ALL SELECT 'unknown_companies', orphan_ids, 'quarantine'
    FROM link_integrity WHERE link_name = 'transaction_company'
    UNION ALL SELECT 'unknown_counterparties', orphan_ids, 'quarantine'
    FROM link_integrity WHERE link_name = 'transaction_counterparty'
    UNION ALL SELECT 'unpriced_currencies', count(*), 'quarantine' FROM unpriced_currencies
    UNION ALL SELECT 'outside_rate_coverage', sum(before_coverage + after_coverage), 'quarantine'
    FROM fx_coverage_check WHERE table_name <> 'fees'
    UNION ALL SELECT 'rate_gaps', sum(gaps), 'quarantine' FROM rate_series_summary
    UNION ALL SELECT 'doubtful_amounts', sum(null_count + zero_count + negative_count), 'review' FROM amount_sanity)
