"""Exact Jaccard similarity self-join on word shingles, using prefix filtering.

1. Each text is shingled once, before any shuffle. The sets are hash-partitioned into blocks of bounded size, and a
   `FrequencyExchange` gives each block the corpus-wide document frequency of its shingles.
2. Each set is sorted by ascending frequency. Similar sets must share a prefix shingle, so a document whose
   prefix contains only unique shingles is pruned. Identical sets are deduplicated.
3. Sets that share a prefix shingle are packed into cells of bounded size. Cells are joined on their prefix
   shingles, subject to the length and positional filters. Hot shingles are joined in tiles to limit skew.
4. Each cell pair is sent to one task, which filters and verifies its candidate set pairs and emits star graphs
   instead of all pairs. Each set belongs to exactly one cell, so no pair is verified twice.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    bit_xor,
    col,
    count,
    expr,
    lit,
    pmod,
    xxhash64,
)

from flowledger.errors import UsageError
from flowledger.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    lengths_to_offsets,
    offsets_to_row_indices,
)
from flowledger.llm.commonness import (
    STEPS_PER_DOUBLING,
    FrequencyExchange,
    decode_frequency_responses,
)
from flowledger.llm.components import (
    STAR_SCHEMA,
    join_stars,
    edges_to_stars,
    with_component_ids,
)
from flowledger.llm.frames import (
    CheckpointFn,
    select_document_columns,
    get_shuffle_partitions,
    checkpoint_scope,
)
from flowledger.llm.jaccard_filters import Cell, find_similar_pairs, suffix_length
from flowledger.llm.tasks import (
    Columns,
    column,
    map_cogroups,
    map_groups,
    map_partitions,
    map_chunks,
)
from flowledger.llm.words import build_shingle_sets, sort_rows
from flowledger.operators.joins import footprint, lookup, union_by_name
from flowledger.sources.scratch import compute_metrics, spool

BLOCK_BYTES = 6 * 2**20
MAX_CELL_TOKENS = 2**18
CELL_SETS = 512
# Approximate number of cells on each side of a join tile.
TILE_CELLS = 16
# A token holds a shingle's log-scaled document frequency in the top byte and this many hash bits below it.
HASH_BITS = 56


def group_similar_documents(
    documents: DataFrame, threshold: float = 0.75, shingle_words: int = 5
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `n_links` for each document.

    Two documents are linked if the Jaccard similarity of their shingle sets is at least `threshold`. Text is
    ASCII-lowercased and split on ASCII whitespace. `component_id` is the minimum id in the connected component,
    and `n_links` counts directly linked documents. All links are found; shingles are compared by hash.

    A text shorter than `shingle_words` words forms a single shingle. Null text or text without words has no
    shingles and no links. Rows with a null id are dropped. Each occurrence of a repeated row counts as another
    copy and is returned. Empty input gives empty output. Other columns are ignored.
    """
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise UsageError(
            "the threshold lies above 0 and up to 1, and a shingle has at least one word"
        )
    ratio = Fraction(threshold).limit_denominator(10**6)
    with checkpoint_scope(documents.sparkSession) as checkpoint:
        sets = checkpoint(
            _build_ordered_sets(
                select_document_columns(documents).filter("doc_id is not null"),
                shingle_words,
                ratio,
                checkpoint,
            )
        )
        cells = checkpoint(_build_cells(sets, ratio, checkpoint))
        stars = map_partitions(
            _find_candidate_cell_pairs(cells, checkpoint),
            partial(_compare_cell_pairs, ratio),
            STAR_SCHEMA,
        )
        rows = sets.select("doc_id", "n_shingles", "fingerprint")
        return spool(with_component_ids(rows, "doc_id", join_stars(stars, checkpoint)))


def _build_ordered_sets(
    texts: DataFrame, width: int, threshold: Fraction, checkpoint: CheckpointFn
) -> DataFrame:
    """Compute each document's `n_shingles` and, if it could have a match, its `fingerprint`, `pivot` and `tokens`."""
    total_bytes = compute_metrics(
        texts, size="coalesce(sum(octet_length(text)), 0) + 16 * count(*)"
    )["size"]
    num_blocks = max(-(-total_bytes // BLOCK_BYTES), get_shuffle_partitions(texts))
    sets = map_chunks(
        texts, "text", partial(_shingle, width), "doc_id bigint, shingles binary"
    )
    blocks = sets.withColumn("block", pmod(xxhash64("doc_id"), lit(num_blocks)))
    replies = FrequencyExchange.among(num_blocks).replies(blocks, checkpoint)
    schema = "doc_id bigint, n_shingles bigint, fingerprint binary, pivot bigint, tokens binary"
    return map_cogroups(
        blocks,
        ["block"],
        replies,
        ["receiver"],
        partial(_order_block_tokens, threshold),
        schema,
    )


def _shingle(width: int, texts: pa.RecordBatch) -> Columns:
    return texts["doc_id"], to_binary_array(*build_shingle_sets(texts["text"], width))


def _order_block_tokens(
    threshold: Fraction, block: pa.Table, replies: pa.Table
) -> Columns:
    packed, offsets = flatten_bytes(column(block, "shingles"))
    shingles = packed.view("<u8")
    offsets = offsets // 8
    log_frequencies = decode_frequency_responses(shingles, replies).astype(np.uint64)
    tokens = (log_frequencies << HASH_BITS | shingles & (2**HASH_BITS - 1)).view("<i8")

    sizes = np.diff(offsets)
    rows = offsets_to_row_indices(offsets)
    shared_counts = np.bincount(rows[log_frequencies > 0], minlength=len(sizes))
    shared_prefix_lengths = np.where(
        sizes > 0, shared_counts - suffix_length(sizes, threshold), 0
    )
    stored_tokens = tokens[(log_frequencies > 0) & (shared_prefix_lengths > 0)[rows]]
    stored_offsets = lengths_to_offsets(shared_counts * (shared_prefix_lengths > 0))
    sort_rows(stored_tokens, stored_offsets)
    fingerprints = [None] * len(sizes)
    pivots = [None] * len(sizes)
    for row in np.flatnonzero(shared_prefix_lengths > 0):
        fingerprints[row] = xxhash.xxh3_128_digest(
            shingles[offsets[row] : offsets[row + 1]]
        )
        pivots[row] = _select_pivot(
            stored_tokens[stored_offsets[row] :][: shared_prefix_lengths[row]]
        )
    return (
        column(block, "doc_id"),
        sizes,
        fingerprints,
        pivots,
        to_binary_array(stored_tokens, stored_offsets),
    )


def _select_pivot(prefix: np.ndarray) -> int:
    """Return the first prefix token at least half as frequent as the last. Near-duplicates usually share this pivot."""
    return int(
        prefix[
            np.searchsorted(
                prefix, ((prefix[-1] >> HASH_BITS) - STEPS_PER_DOUBLING) << HASH_BITS
            )
        ]
    )


def _build_cells(
    sets: DataFrame, threshold: Fraction, checkpoint: CheckpointFn
) -> DataFrame:
    """Pack distinct sets into cells by pivot, splitting oversized pivots across as many cells as needed."""
    set_columns = (
        any_value(name).alias(name) for name in ("n_shingles", "pivot", "tokens")
    )
    distinct_sets = sets.filter("fingerprint is not null").groupBy("fingerprint")
    distinct_sets = checkpoint(
        distinct_sets.agg(
            F.min("doc_id").alias("doc_id"), count("*").alias("copies"), *set_columns
        )
    )
    cell_fraction_sql = (
        f"greatest(octet_length(tokens) / {8 * MAX_CELL_TOKENS}, 1 / {CELL_SETS})"
    )
    skewed_pivots = checkpoint(
        distinct_sets.groupBy("pivot")
        .agg(expr(f"ceil(sum({cell_fraction_sql})) as parts"))
        .filter("parts > 1")
    )
    with_parts = lookup(
        distinct_sets,
        skewed_pivots,
        ["pivot"],
        compute_metrics(skewed_pivots, size=footprint())["size"],
    )
    assigned = with_parts.withColumn(
        "cell", expr("xxhash64(pivot, pmod(xxhash64(fingerprint), coalesce(parts, 1)))")
    )
    schema = "cell bigint, sets int, packed binary, token array<bigint>, smallest array<bigint>, reach array<bigint>"
    return map_groups(
        assigned.drop("fingerprint", "pivot", "parts"),
        ["cell"],
        partial(_pack_cell, threshold),
        schema,
    )


def _pack_cell(threshold: Fraction, sets: pa.Table) -> Columns:
    tokens, offsets = flatten_bytes(column(sets, "tokens"))
    ids, copies, sizes = (
        sets[name].to_numpy() for name in ("doc_id", "copies", "n_shingles")
    )
    cell = Cell(ids, copies, sizes, offsets // 8, tokens.view("<i8"))
    return [
        [value]
        for value in (
            sets["cell"][0].as_py(),
            len(ids),
            cell.pack(),
            *cell.prefix_index(threshold),
        )
    ]


def _build_tiled_index(cells: DataFrame, checkpoint: CheckpointFn) -> DataFrame:
    """Index cells by prefix token, replicating each entry to every tile (`first`, `second`) with its `own` side.

    A large cluster of near-duplicates lists the same cells under many tokens. These tokens are merged into one,
    using the widest bounds among them, to avoid generating the same pairs repeatedly.
    """
    index = cells.selectExpr("cell", "inline(arrays_zip(token, smallest, reach))")
    token_stats = index.groupBy("token").agg(
        expr(f"ceil(count(*) / {TILE_CELLS}) as sides"), bit_xor("cell").alias("roster")
    )
    hot_tokens = checkpoint(token_stats.filter("sides > 1"))
    index = lookup(
        index,
        hot_tokens,
        ["token"],
        compute_metrics(hot_tokens, size=footprint())["size"],
    )
    bounds = F.min("smallest").alias("smallest"), F.max("reach").alias("reach")
    merged = (
        index.filter("sides is not null")
        .groupBy("cell", "sides", col("roster").alias("token"))
        .agg(*bounds)
    )
    entries = union_by_name(
        [
            merged,
            index.filter("sides is null").selectExpr(
                "* except (sides, roster)", "1L as sides"
            ),
        ]
    )
    replicated = entries.selectExpr(
        "*", "pmod(cell, sides) as own", "explode(sequence(0L, sides - 1)) as facing"
    )
    return replicated.selectExpr(
        "* except (sides, facing)",
        "least(own, facing) as first",
        "greatest(own, facing) as second",
    )


def _candidates(index: DataFrame) -> DataFrame:
    """Return cell pairs (`low`, `high`) that share a tile and pass the filters. Even small inputs are repartitioned."""
    tile_keys = ["token", "first", "second"]
    index = index.repartition(get_shuffle_partitions(index), *tile_keys)
    pair_condition = "a.own + b.own = first + second and a.cell < b.cell and a.smallest <= b.reach and b.smallest <= a.reach"
    pairs = (
        index.alias("a")
        .join(index.alias("b").hint("merge"), tile_keys)
        .filter(pair_condition)
    )
    return pairs.selectExpr("a.cell as low", "b.cell as high")


def _find_candidate_cell_pairs(cells: DataFrame, checkpoint: CheckpointFn) -> DataFrame:
    """Return the cell pairs (`one`, `other`) to compare, evenly partitioned. `other` is null for a self-comparison."""
    cross_pairs = (
        _candidates(_build_tiled_index(cells, checkpoint))
        .distinct()
        .join(cells.selectExpr("cell as low", "packed as one").hint("merge"), "low")
        .join(cells.selectExpr("cell as high", "packed as other").hint("merge"), "high")
    )
    self_pairs = cells.filter("sets > 1").selectExpr(
        "cell as low", "cell as high", "packed as one", "binary(null) as other"
    )
    return (
        self_pairs.unionByName(cross_pairs)
        .repartition(get_shuffle_partitions(cells), "low", "high")
        .select("one", "other")
    )


def _compare_cell_pairs(
    threshold: Fraction, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch in batches:
        stars = [
            _compare_cells(threshold, left.as_py(), right.as_py())
            for left, right in zip(batch["one"], batch["other"])
        ]
        if stars:
            yield [np.concatenate(parts) for parts in zip(*stars)]


def _compare_cells(
    threshold: Fraction, packed: bytes, other_packed: bytes | None
) -> Columns:
    cell = Cell.unpack(packed)
    if other_packed is None:
        return edges_to_stars(
            cell.ids, cell.copies, *find_similar_pairs(cell, cell, threshold)
        )
    other_cell = Cell.unpack(other_packed)
    left_rows, right_rows = find_similar_pairs(cell, other_cell, threshold)
    return edges_to_stars(
        np.append(cell.ids, other_cell.ids),
        np.append(cell.copies, other_cell.copies),
        left_rows,
        right_rows + len(cell.ids),
    )
