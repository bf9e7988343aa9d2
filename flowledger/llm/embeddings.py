"""Detect near-duplicate embeddings using spherical k-means cells and blockwise cosine similarity within each cell.

Each label is partitioned into its own cells. Cells are as large as a task can comfortably hold, because a vector is
replicated once per nearby cell boundary. Replicas are shuffled in waves of roughly the input size, and each wave's
shuffle files are released before the next starts, so disk usage does not depend on the data distribution.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import any_value, col, count, expr, lit, pmod, size, xxhash64

from flowledger.errors import UsageError
from flowledger.llm.arrays import (
    flatten_lists,
    to_list_array,
    lengths_to_offsets,
    offsets_to_row_indices,
    run_start_mask,
)
from flowledger.llm.components import (
    STAR_SCHEMA,
    StarAccumulator,
    join_stars,
    with_component_ids,
)
from flowledger.llm.frames import CheckpointFn, get_shuffle_partitions, checkpoint_scope
from flowledger.llm.kmeans import (
    DOT_PRODUCTS_PER_BATCH,
    spherical_kmeans,
    normalize_rows,
)
from flowledger.llm.tasks import Columns, column, map_groups, map_chunks
from flowledger.operators.joins import footprint, lookup, union_by_name
from flowledger.sources.scratch import compute_metrics, spool

MAX_SAMPLE_VALUES = 2**23
SAMPLE_ROWS_PER_CELL = 64
MIN_SAMPLE_ROWS = 4096
# Minimum number of cells per label, unless that would leave fewer than MIN_CELL_ROWS sampled rows per cell.
MIN_CELLS = 4
MIN_CELL_ROWS = 8
# Approximate limits on the vectors and vector elements per block. The target cell size is half a block.
BLOCK_VECTORS = 2**14
MAX_BLOCK_VALUES = 2**22
# Each wave shuffles this multiple of the input's vector elements, or LEAST_WAVE_VALUES if that is larger.
WAVE_LOAD_FACTOR = 1.25
LEAST_WAVE_VALUES = 2**22
# Margin added to every cell boundary to absorb floating-point rounding error.
BOUNDARY_TOLERANCE = 1e-6

_CELL_KEY_COLUMNS = ("scope", "length", "cell")

# Centroids for each group of vectors with the same label and dimension, keyed by (label hash, dimension).
Centroids = dict[tuple[int, int], np.ndarray]


def group_similar_vectors(
    embeddings_df: DataFrame,
    threshold: float = 0.98,
    within: str | None = "label",
    cells: int | None = None,
    sample_values: int = MAX_SAMPLE_VALUES,
) -> DataFrame:
    """Group near-duplicate (vec_id, embedding) rows, returning `vec_id`, `n_links`, `component_id` and `kept`.

    Two vectors are linked if their double-precision cosine similarity is at least `threshold` and they have the same
    value in the `within` column, if given. `component_id` is the minimum id in the connected component, and `kept`
    is true for that vector.

    The search is exact. Each vector's home cell is the nearest of its label's `cells`, whose number by default scales
    with the label's size. The vector is also replicated to every cell whose boundary is within half the maximum link
    distance, so for any linked pair, one vector always appears in the other's home cell. Centroids are fitted on a
    sample of at most `sample_values` vector elements; they affect performance, never the result. Exact duplicates are
    compared once, and oversized cells are split into blocks, with each block pair processed as a separate task.

    A vector has no links if it is null, all zeros, contains a null or non-finite element, or has a null `within`
    value. Vectors of different dimensions are never linked. Rows with a null id are dropped. Duplicate rows count as
    additional copies and are all returned. Empty input gives empty output. Other columns are ignored.
    """
    if not -1 <= threshold <= 1:
        raise UsageError("the threshold is a cosine")
    scope = col(within).cast("string") if within else lit("")
    df = embeddings_df.select(
        col("vec_id").cast("bigint"), "embedding", scope.alias("scope")
    )
    df = df.filter("vec_id is not null")
    is_finite = (
        "forall(embedding, x -> coalesce(abs(double(x)) < double('inf'), false))"
    )
    is_valid = f"scope is not null and {is_finite} and exists(embedding, x -> x != 0)"
    fingerprint = "struct(xxhash64(scope, embedding), xxhash64(embedding, scope))"
    with checkpoint_scope(embeddings_df.sparkSession) as checkpoint:
        with checkpoint_scope(embeddings_df.sparkSession) as temp_checkpoint:
            any_value_aggs = (
                any_value(name).alias(name) for name in ("scope", "embedding")
            )
            distinct_df = df.filter(is_valid).groupBy(
                expr(fingerprint).alias("fingerprint")
            )
            distinct_df = temp_checkpoint(
                distinct_df.agg(
                    F.min("vec_id").alias("vec_id"),
                    count("*").alias("copies"),
                    *any_value_aggs,
                )
            )
            assigned_df = checkpoint(
                _with_cell_assignments(
                    distinct_df,
                    _fit_centroids(distinct_df, cells, sample_values, threshold),
                    threshold,
                )
            )
        fingerprints_df = checkpoint(
            df.selectExpr(
                "vec_id", f"if({is_valid}, {fingerprint}, null) as fingerprint"
            )
        )
        grouped_df = with_component_ids(
            fingerprints_df,
            "vec_id",
            join_stars(
                _find_edges_in_waves(assigned_df, threshold, checkpoint), checkpoint
            ),
        )
        return spool(
            grouped_df.selectExpr(
                "vec_id", "n_links", "component_id", "vec_id = component_id as kept"
            )
        )


def _normalize_embeddings(embeddings: pa.Array) -> np.ndarray:
    """Convert valid embeddings of equal dimension to a float64 matrix of L2-normalized rows."""
    values = (
        flatten_lists(embeddings)[0].astype(np.float64).reshape(len(embeddings), -1)
    )
    # Scaling by a power of two is exact, and prevents overflow when squaring extreme values.
    return normalize_rows(
        np.ldexp(
            values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1], out=values
        )
    )


def _group_by_scope_and_dimension(
    scope_hashes: pa.Array, embeddings: pa.Array
) -> dict[tuple[int, int], np.ndarray]:
    """Return the row indices for each (scope hash, dimension) group. The input must not be empty."""
    hashes = scope_hashes.to_numpy()
    dimensions = embeddings.value_lengths().to_numpy()
    order = np.lexsort((dimensions, hashes))
    starts = np.flatnonzero(
        run_start_mask(hashes[order]) | run_start_mask(dimensions[order])
    )
    return {
        (int(hashes[indices[0]]), int(dimensions[indices[0]])): indices
        for indices in np.split(order, starts[1:])
    }


def _fit_centroids(
    vectors: DataFrame, cells: int | None, sample_values: int, threshold: float
) -> Centroids:
    """Fit centroids on a hash-based sample, independent of partitioning. Groups with few sampled rows get one cell."""
    metrics = compute_metrics(
        vectors, length="int(least(max(size(embedding)), 2 * avg(size(embedding))))"
    )
    if not (total_rows := metrics["rows"]):
        return {}

    def get_cell_count(num_vectors: float, dimension: int) -> int:
        return cells or max(
            math.ceil(
                2 * num_vectors / min(BLOCK_VECTORS, MAX_BLOCK_VALUES / dimension)
            ),
            MIN_CELLS,
        )

    sample_size = max(
        SAMPLE_ROWS_PER_CELL * get_cell_count(total_rows, metrics["length"]),
        MIN_SAMPLE_ROWS,
    )
    sample_size = min(sample_size, sample_values // metrics["length"])
    sample_key = pmod(xxhash64("vec_id"), lit(2**53)) / 2**53
    candidates_df = vectors.filter(
        (size("embedding") <= metrics["length"])
        & (sample_key < (2 * sample_size + 100) / total_rows)
    )
    sample = (
        candidates_df.orderBy(sample_key, "fingerprint")
        .limit(sample_size)
        .selectExpr("xxhash64(scope) as hash", "embedding")
        .toArrow()
    )
    embeddings = column(sample, "embedding")
    centroids = {}
    for group_key, indices in (
        _group_by_scope_and_dimension(column(sample, "hash"), embeddings).items()
        if len(sample)
        else ()
    ):
        num_cells = min(
            get_cell_count(total_rows * len(indices) / len(sample), group_key[1]),
            len(indices) // MIN_CELL_ROWS,
        )
        if num_cells > 1:
            centroids[group_key] = _deduplicate_centroids(
                spherical_kmeans(
                    _normalize_embeddings(embeddings.take(indices)), num_cells
                ),
                threshold,
            )
    return centroids


def _deduplicate_centroids(centroids: np.ndarray, threshold: float) -> np.ndarray:
    """Drop near-duplicate centroids, so that a dense cluster is not replicated across dozens of cells."""
    keep_mask = np.ones(len(centroids), bool)
    for i, centroid in enumerate(centroids):
        if keep_mask[i]:
            keep_mask[i + 1 :] &= centroids[i + 1 :] @ centroid < threshold
    return centroids[keep_mask]


def _with_cell_assignments(
    vectors: DataFrame, centroids: Centroids, threshold: float
) -> DataFrame:
    """Add each vector's nearest cell (`home`) and the other cells it is replicated to (`visits`)."""
    vectors = vectors.selectExpr(
        "vec_id", "copies", "scope", "embedding", "xxhash64(scope) as hash"
    )
    assign_batch = partial(
        _assign_cells, vectors.sparkSession.sparkContext.broadcast(centroids), threshold
    )
    schema = ", ".join(f"{name} {data_type}" for name, data_type in vectors.dtypes)
    assigned_df = map_chunks(
        vectors, "embedding", assign_batch, f"{schema}, home int, visits array<int>"
    )
    return assigned_df.selectExpr("* except (hash)", "size(embedding) as length")


def _assign_cells(
    shared: Broadcast, threshold: float, vectors: pa.RecordBatch
) -> Columns:
    """Assign each vector in a batch to its home cell and replica cells.

    A vector x with nearest centroid a is at distance x.(a - b) / |a - b| from the boundary with centroid b.
    An edge between the two cells crosses that boundary, so one endpoint is within half the edge's length of it.
    """
    radius = math.sqrt(2 - 2 * threshold) / 2
    home_cells = np.zeros(len(vectors), np.int32)
    replicas = [np.empty((2, 0), int)]
    for group_key, indices in _group_by_scope_and_dimension(
        vectors["hash"], vectors["embedding"]
    ).items():
        if (centroids := shared.value.get(group_key)) is None:
            continue
        for batch_indices in np.array_split(
            indices,
            min(
                math.ceil(len(indices) * len(centroids) / DOT_PRODUCTS_PER_BATCH),
                len(indices),
            ),
        ):
            similarities = (
                _normalize_embeddings(vectors["embedding"].take(batch_indices))
                @ centroids.T
            )
            home_cells[batch_indices] = nearest = similarities.argmax(axis=1)
            centroid_distances = np.sqrt(
                np.maximum(2 - 2 * centroids[nearest] @ centroids.T, 0)
            )
            is_near_boundary = (
                similarities.max(axis=1, keepdims=True) - similarities
                <= radius * centroid_distances + BOUNDARY_TOLERANCE
            )
            is_near_boundary[np.arange(len(batch_indices)), nearest] = False
            rows, cells = np.nonzero(is_near_boundary)
            replicas.append(np.stack([batch_indices[rows], cells]))
    rows, cells = np.concatenate(replicas, axis=1)
    offsets = lengths_to_offsets(np.bincount(rows, minlength=len(vectors)))
    return (
        *vectors.columns,
        home_cells,
        to_list_array(cells[np.argsort(rows, kind="stable")], offsets),
    )


def _find_edges_in_waves(
    assigned_df: DataFrame, threshold: float, checkpoint: CheckpointFn
) -> DataFrame:
    """Find the edges in every cell and return them as stars.

    Oversized cells are split into blocks of home vectors (`residents`) and blocks of replicas (`visitors`).
    Replica blocks are compared only with home blocks.
    """
    entries = assigned_df.selectExpr("*", "explode(array_append(visits, home)) as cell")
    block_capacity = (
        f"greatest(least({BLOCK_VECTORS}, {MAX_BLOCK_VALUES} div length), 1)"
    )
    cell_sizes_df = entries.groupBy(*_CELL_KEY_COLUMNS).agg(
        expr("count_if(cell = home) as residents"),
        expr("count_if(cell != home) as visitors"),
    )
    replica_blocks_expr = f"if(residents + visitors > {block_capacity}, ceil(visitors / {block_capacity}), 0) as visiting"
    cell_sizes_df = checkpoint(
        cell_sizes_df.selectExpr(
            "*", f"ceil(residents / {block_capacity}) as residing", replica_blocks_expr
        )
    )
    is_oversized = "residing + visiting > 1"
    metrics = compute_metrics(
        cell_sizes_df,
        held="coalesce(sum(double(length) * residents), 0)",
        sent="coalesce(sum(double(length) * (residents * (residing + visiting) + visitors * residing)), 0)",
        size=footprint("scope", where=is_oversized),
    )
    oversized_df = cell_sizes_df.filter(is_oversized).drop("residents", "visitors")
    tiles_df = _replicate_to_tiles(
        lookup(entries, oversized_df, list(_CELL_KEY_COLUMNS), metrics["size"]).fillna(
            {"residing": 1, "visiting": 0}
        )
    )
    num_waves = max(
        math.ceil(
            metrics["sent"] / max(WAVE_LOAD_FACTOR * metrics["held"], LEAST_WAVE_VALUES)
        ),
        1,
    )
    num_partitions = get_shuffle_partitions(assigned_df)

    def find_wave_edges(wave: int) -> DataFrame:
        wave_df = tiles_df.filter(f"turn % {num_waves} = {wave}").selectExpr(
            "* except (turn)", f"int(turn div {num_waves} % {num_partitions}) task"
        )
        group_keys = ["task", *_CELL_KEY_COLUMNS, "low", "high"]
        return map_groups(
            wave_df.repartitionById(num_partitions, "task"),
            group_keys,
            partial(_find_tile_edges, threshold),
            STAR_SCHEMA,
        )

    return union_by_name(
        [
            *(checkpoint(find_wave_edges(wave)) for wave in range(1, num_waves)),
            find_wave_edges(0),
        ]
    )


def _replicate_to_tiles(entries: DataFrame) -> DataFrame:
    """Replicate each (vector, cell) entry to every tile, or block pair (`low`, `high`), that includes its block.

    `leads` marks the query vectors: home vectors in the low block. For these, `earlier` lists the lower-numbered
    cells they are replicated to. A label's tiles get successive `turn` values so that they are evenly distributed.
    """
    block_expr = "if(cell = home or visiting = 0, pmod(draw, residing), residing + pmod(draw, visiting)) as block"
    paired_block_expr = (
        "explode(sequence(0, residing + if(cell = home, visiting, 0) - 1)) as facing"
    )
    block_pairs_df = (
        entries.filter("residing > 0")
        .withColumn("draw", xxhash64("vec_id"))
        .selectExpr("*", block_expr, paired_block_expr)
    )
    return block_pairs_df.selectExpr(
        "* except (visits, draw, residing, visiting, block, facing)",
        "least(block, facing) as low",
        "greatest(block, facing) as high",
        "cell = home and block = low as leads",
        "if(leads, filter(visits, other -> other < home), null) as earlier",
        f"pmod(xxhash64(scope, length), {2**32}) + cell + low * (residing + visiting) + high as turn",
    )


def _find_tile_edges(threshold: float, tile: pa.Table) -> Columns:
    """Compare query vectors in batches with the tile's other vectors and, in a diagonal tile, with later queries."""
    cell, low, high = (tile[name][0].as_py() for name in ("cell", "low", "high"))
    tile = tile.sort_by([("leads", "descending")])
    vectors = _normalize_embeddings(column(tile, "embedding"))
    home_cells = tile["home"].to_numpy()
    earlier_cells, offsets = flatten_lists(column(tile, "earlier"))
    accumulator = StarAccumulator(tile["vec_id"].to_numpy(), tile["copies"].to_numpy())
    num_queries = int(tile["leads"].to_numpy().sum())
    batch_size = max(DOT_PRODUCTS_PER_BATCH // len(tile), 1)
    for start in range(0, num_queries, batch_size):
        end = min(start + batch_size, num_queries)
        candidate_start = start if low == high else num_queries
        is_similar = vectors[start:end] @ vectors[candidate_start:].T >= threshold
        if low == high:
            is_similar[:, : end - start] &= ~np.tri(end - start, dtype=bool)
        match_rows = np.flatnonzero(is_similar.any(axis=1))
        match_cols = np.flatnonzero(is_similar.any(axis=0))
        # When two vectors are replicated to each other's home cells, count the edge only in the lower-numbered cell.
        candidate_homes, home_indices = np.unique(
            np.minimum(home_cells[candidate_start + match_cols], cell),
            return_inverse=True,
        )
        replica_keys = (
            offsets_to_row_indices(offsets[start : end + 1]) * (cell + 1)
            + earlier_cells[offsets[start] : offsets[end]]
        )
        already_counted = np.isin(
            match_rows[:, None] * (cell + 1) + candidate_homes, replica_keys
        )
        accumulator.add_matrix(
            start + match_rows,
            candidate_start + match_cols,
            is_similar[match_rows][:, match_cols] & ~already_counted[:, home_indices],
        )
    return accumulator.columns()
