"""Mine hard negatives for contrastive training: rows with a different label that score close to a positive.

The search is exact. Anchors and candidates are each hash-partitioned into blocks of bounded size, regardless of
label or value skew. Each pair of blocks (a tile) is searched using `shared_lists` and emits only its top-k rows per
query. Only a small table of block counts is broadcast, and no vectors are collected to the driver.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, expr, lit, pmod

from flowledger.errors import UsageError
from flowledger.llm.arrays import flatten_lists
from flowledger.llm.frames import get_shuffle_partitions, checkpoint_scope
from flowledger.llm.shared_lists import SearchQueries, QuantizedVectors, TopKSearch
from flowledger.llm.tasks import Columns, column, map_groups
from flowledger.operators.joins import footprint, lookup, union_by_name
from flowledger.operators.ranking import top_n_per_group
from flowledger.sources.scratch import compute_metrics, measured_checkpoint, spool

# Approximate maximum number of vector components per block.
MAX_BLOCK_VALUES = 2**22
# Candidates are split into smaller blocks to keep every task busy, but not below this many rows per block.
MIN_BLOCK_ROWS = 1024
SCORE_LIMIT = 2**62


def mine_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 10,
    band: tuple[int, int] = (30, 90),
    scale: int = 256,
    block_values: int = MAX_BLOCK_VALUES,
) -> DataFrame:
    """Build (`anchor_id`, `positive_id`, `negative_id`) triplets from rows of (vec_id, embedding, label).

    Each component x is quantized to floor(`scale` * x), and a row's score is its integer inner product with the
    anchor. Rows are ranked by descending score, with ties broken by the smaller id. An anchor's positives are the top
    `positives` other rows with the same label. For each positive, the result has the top `negatives` rows with a
    different label whose `negative_score` is within `band` percent of the `positive_score`, inclusive; `rank` starts
    at 1. The upper bound excludes likely mislabelled positives, and the lower bound excludes easy negatives.

    Rows with a null id, label or vector, or with a null or non-finite component, are dropped. Zero vectors are kept.
    Only vectors of the same dimension are compared. Duplicate ids are deduplicated, keeping the minimum (label,
    vector). Anchors without positives, positives without negatives and empty input produce no rows. Other columns are
    used only to evaluate `is_anchor`. The job fails if a vector's norm is so large that scores could overflow 64 bits.
    """
    if min(positives, negatives, scale) < 1 or not 0 <= band[0] <= band[1] <= 100:
        raise UsageError(
            "the counts and the scale are positive, and the band is two ascending percentages"
        )
    with checkpoint_scope(embeddings.sparkSession) as materialize:
        vectors = materialize(_prepare_vectors(embeddings, is_anchor, scale))
        _check_score_overflow(vectors)
        anchors = vectors.filter("is_anchor")
        search = partial(_find_top_candidates, scale=scale, block_values=block_values)

        unbounded_query = f"array(struct(vec_id as key, -{SCORE_LIMIT} as floor, {SCORE_LIMIT} as ceiling)) as searches"
        positives_df = search(
            anchors.selectExpr("*", unbounded_query),
            vectors,
            ["length", "label"],
            "vec_id",
            positives,
        )
        positives_df = materialize(
            positives_df.selectExpr(
                "anchor_id", "found_id as positive_id", "score as positive_score"
            )
        )

        min_score = f"-{_percent_of_sql('-positive_score', band[0])}"
        max_score = _percent_of_sql("positive_score", band[1])
        score_bands = positives_df.selectExpr(
            "anchor_id",
            "positive_id as key",
            f"{min_score} as floor",
            f"{max_score} as ceiling",
        )
        score_bands = score_bands.filter("floor <= ceiling").groupBy(
            col("anchor_id").alias("vec_id")
        )
        score_bands = score_bands.agg(
            expr("collect_list(struct(key, floor, ceiling)) as searches")
        )
        negatives_df = search(
            anchors.join(score_bands, "vec_id"), vectors, ["length"], "label", negatives
        )
        negatives_df = negatives_df.withColumnsRenamed(
            {"key": "positive_id", "found_id": "negative_id", "score": "negative_score"}
        )
        triplets = negatives_df.join(positives_df, ["anchor_id", "positive_id"])
        return spool(
            triplets.select(
                "anchor_id",
                "positive_id",
                "rank",
                "negative_id",
                "positive_score",
                "negative_score",
            )
        )


def _prepare_vectors(embeddings: DataFrame, is_anchor: Column, scale: int) -> DataFrame:
    anchor_flag = coalesce(is_anchor, lit(False)).alias("is_anchor")
    vectors = embeddings.select(
        col("vec_id").cast("bigint"), "label", "embedding", anchor_flag
    )
    is_finite = (
        "forall(embedding, x -> coalesce(abs(double(x)) < double('inf'), false))"
    )
    grouped_by_id = vectors.filter(
        f"vec_id is not null and label is not null and {is_finite}"
    ).groupBy("vec_id")
    return grouped_by_id.agg(
        expr("min(struct(label, embedding)) as row"),
        expr("any(is_anchor) as is_anchor"),
    ).selectExpr(
        "vec_id",
        "row.*",
        "is_anchor",
        "size(row.embedding) as length",
        f"aggregate(row.embedding, 0D, (total, x) -> total + pow(abs(double(x)) * {scale} + 1, 2)) as reach",
    )


def _check_score_overflow(vectors: DataFrame) -> None:
    """Raise if scores could overflow. A score is at most the product of two norms; `reach` bounds the squared norm."""
    metrics = compute_metrics(
        vectors,
        vec_id="max_by(vec_id, reach)",
        bound="sqrt(max(reach) * max(if(is_anchor, reach, 1)))",
    )
    if float(metrics["bound"] or 0) >= SCORE_LIMIT:
        raise UsageError(
            f"the scores of vector {metrics['vec_id']} might not fit 64 bits; choose a smaller scale"
        )


def _percent_of_sql(score_expr: str, percent: int) -> str:
    """Build a SQL expression for a percentage of an integer, rounded down using exact decimal arithmetic."""
    return f"bigint(floor(cast({score_expr} as decimal(19)) * {int(percent)} * 0.01))"


def _find_top_candidates(
    anchors: DataFrame,
    candidates: DataFrame,
    alike: list[str],
    unlike: str,
    count: int,
    scale: int,
    block_values: int,
) -> DataFrame:
    """Return the top `count` candidates (`found_id`, `score`, `rank`) per anchor and `key` in its `searches`.

    A candidate must match the anchor on the `alike` columns and differ from it on the `unlike` column.
    """
    num_partitions = get_shuffle_partitions(candidates)
    rows_per_block = f"greatest({block_values} div greatest(length, 64), 1)"
    min_blocks = f"least(count(*) div {MIN_BLOCK_ROWS}, {num_partitions})"
    block_counts = candidates.groupBy(*alike).agg(
        expr(f"ceil(count_if(is_anchor) / {rows_per_block}) as anchor_blocks"),
        expr(
            f"greatest(ceil(count(*) / {rows_per_block}), {min_blocks}) as candidate_blocks"
        ),
    )
    size_expr = footprint(*(f"string({name})" for name in alike))
    block_counts, metrics = measured_checkpoint(
        block_counts.filter("anchor_blocks > 0"), size=size_expr
    )

    def assign_tiles(
        df: DataFrame, side: str, other_side: str, *extra_columns: str
    ) -> DataFrame:
        return lookup(df, block_counts, alike, metrics["size"], "inner").selectExpr(
            *dict.fromkeys(["vec_id", "embedding", *alike, unlike, *extra_columns]),
            f"pmod(xxhash64(vec_id), {side}_blocks) as {side}_block",
            f"explode(sequence(0L, {other_side}_blocks - 1)) as {other_side}_block",
            "candidate_blocks",
        )

    combined = union_by_name(
        [
            assign_tiles(anchors, "anchor", "candidate", "searches"),
            assign_tiles(candidates, "candidate", "anchor"),
        ]
    )
    tiles = combined.withColumn(
        "tile", expr("anchor_block * candidate_blocks + candidate_block")
    )
    tiles = tiles.withColumn(
        "task", pmod(F.hash(*alike) + col("tile"), lit(num_partitions)).cast("int")
    )
    schema = "anchor_id bigint, key bigint, found_id bigint, score bigint"
    search = partial(_search_tile, unlike, scale)
    matches = map_groups(
        tiles.repartitionById(num_partitions, "task"),
        ["task", *alike, "tile"],
        partial(search, count),
        schema,
    )
    return top_n_per_group(
        matches, ["anchor_id", "key"], [desc("score"), "found_id"], count, "rank"
    )


def _search_tile(unlike: str, scale: int, count: int, tile: pa.Table) -> Columns:
    tile = tile.sort_by("vec_id")
    is_anchor = tile["searches"].is_valid().to_numpy()
    if is_anchor.all() or not is_anchor.any():
        return [], [], [], []
    components, _ = flatten_lists(column(tile, "embedding"))
    quantized = (
        np.floor(components.astype(np.float64) * scale)
        .astype(np.int64)
        .reshape(len(tile), -1)
    )
    ids = tile["vec_id"].to_numpy()
    tags = column(tile, unlike).dictionary_encode().indices.to_numpy()
    query_lists = column(tile, "searches").filter(is_anchor)
    keys, min_scores, max_scores = (
        field.to_numpy() for field in query_lists.flatten().flatten()
    )
    queries = SearchQueries(
        query_lists.value_parent_indices().to_numpy(), min_scores, max_scores
    )
    top_k = TopKSearch(
        QuantizedVectors(quantized[is_anchor], tags[is_anchor]),
        QuantizedVectors(quantized[~is_anchor], tags[~is_anchor]),
        queries,
        count,
    )
    hits = np.nonzero(top_k.found >= 0)
    return (
        ids[is_anchor][queries.anchors[hits[0]]],
        keys[hits[0]],
        ids[~is_anchor][top_k.found[hits]],
        top_k.scores[hits],
    )
