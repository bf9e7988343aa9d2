-- The arrows with their labels.
-- uses: star_map_arrows
SELECT *, format('£{:,} · {} txns · £{:,} fee', round_even(round(gbp_volume, 6), 0)::HUGEINT, txn_count,
                 round_even(round(gbp_fee_revenue, 6), 0)::HUGEINT) AS label
FROM star_map_arrows
