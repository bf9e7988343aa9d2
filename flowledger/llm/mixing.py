"""Mix data sources to target weights using proportionate-fair (Pfair) scheduling.

Each source's documents are split into blocks, and `pfair` assigns every block a slot so that each source always stays
less than one block from its target share. The schedule is periodic, with a frame length equal to the sum of the
weights. One frame, or the prefix of it that is needed, is computed in parallel over slot ranges and then joined to
the blocks to assign their slots.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    expr,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from flowledger.errors import UsageError
from flowledger.llm.pfair import PfairScheduler
from flowledger.llm.tasks import Columns, map_groups, map_partitions
from flowledger.operators.joins import footprint, lookup
from flowledger.operators.ranking import with_row_number
from flowledger.sources.scratch import (
    checkpoint,
    measured_checkpoint,
    create_small_dataframe,
)

DOCUMENTS_PER_BLOCK = 8
LEAST_RANGE_SLOTS = 2**14
MAX_SOURCE_LIST_BYTES = 2**28


def compute_temperature_weights(
    documents: DataFrame, exponent: float = 0.5
) -> DataFrame:
    """Compute a document `quota` and an equal `weight` per `source` by temperature sampling, without upsampling.

    Each source is downsampled to its temperature-scaled share of all documents, rounded up, or kept in full if it is
    smaller than that. Shares are proportional to source size raised to `exponent`: 1 keeps everything, and 0 caps
    every source at the mean size. Since no source is upsampled, its share of the mixture is its quota divided by the
    sum of all quotas.
    """
    source_counts, totals = measured_checkpoint(
        documents.filter("doc_id is not null")
        .groupBy(col("source").cast("string").alias("source"))
        .count(),
        documents="coalesce(sum(count), 1)",
        tempered=f"coalesce(sum(pow(count, {exponent})), 1)",
    )
    share = F.pow("count", exponent) / totals["tempered"]
    quota = least(
        greatest(ceil(F.round(totals["documents"] * share, 6)), lit(1)), "count"
    )
    return source_counts.select("source", quota.alias("weight"), quota.alias("quota"))


def build_mixing_schedule(
    documents: DataFrame,
    weights: DataFrame | Mapping[str | None, int],
    block_documents: int = DOCUMENTS_PER_BLOCK,
    seed: int = 0,
) -> DataFrame:
    """Return one schedule row per document, with columns `doc_id`, `source`, `target_share`, `block`, `release`,
    `deadline`, `slot`, `position` and `selected`.

    `weights` maps each source to an integer; its target share is that weight divided by the total weight. Each
    source's documents are shuffled using `seed` and split into blocks, the last of which may be partial. The mixture
    consists of the `selected` documents ordered by `position`.

    A weights DataFrame may also set a document `quota` per source. Exactly the blocks that cover the quota are then
    selected, regardless of their slots: the source follows its target share until the quota is met, and its later
    slots are skipped. Sources without a quota all stop at the first slot where any of them is exhausted.

    A null source is treated as a regular source. Documents whose source has no positive weight get no slot and are
    not selected, and weights for sources without documents are ignored. Rows with a null id are dropped, and
    duplicate ids are deduplicated, keeping the minimum source. Text and other columns are not read, and empty input
    produces an empty schedule. The source list is broadcast to every task, so the job fails above roughly two million
    sources.
    """
    if block_documents < 1:
        raise UsageError("a block holds at least one document")
    if isinstance(weights, Mapping):
        if not all(isinstance(weight, int) for weight in weights.values()):
            raise UsageError("weights are whole numbers, such as 70 and 30")
        weights = create_small_dataframe(
            documents.sparkSession, weights.items(), "source string, weight bigint"
        )
    doc_sources = documents.filter("doc_id is not null").groupBy(
        col("doc_id").cast("bigint").alias("doc_id")
    )
    # Wrap the source in a struct to make the join key null-safe.
    doc_sources = checkpoint(
        doc_sources.agg(expr("named_struct('source', min(string(source))) as origin"))
    )
    sources, sources_bytes = _collect_weighted_sources(
        doc_sources, weights, block_documents
    )
    scheduler = PfairScheduler([source[1] for source in sources])
    spark = documents.sparkSession
    schema = "number int, source string, weight bigint, quota bigint, blocks bigint"
    sources_df = create_small_dataframe(
        spark, ((index, *source) for index, source in enumerate(sources)), schema
    )
    first_empty_slot = (
        f"(blocks - turn + weight - 1) div weight * {scheduler.frame} + frame_slot"
    )
    frame_slots, metrics = measured_checkpoint(
        lookup(
            assign_frame_slots(spark, scheduler, [source[-1] for source in sources]),
            sources_df.drop("source"),
            ["number"],
            sources_bytes,
        ),
        size=footprint(),
        end=f"min(if(quota is null, {first_empty_slot}, null))",
    )
    doc_blocks = with_row_number(
        doc_sources, ["origin"], [xxhash64("doc_id", lit(seed)), "doc_id"], "nth"
    ).selectExpr(
        "doc_id",
        "origin",
        f"(nth - 1) div {block_documents} as block",
        f"(nth - 1) % {block_documents} as place",
    )
    weighted_docs = lookup(
        doc_blocks,
        sources_df.selectExpr("struct(source) as origin", "* except (source)"),
        ["origin"],
        sources_bytes,
    )
    scheduled_docs = lookup(
        weighted_docs.withColumn("turn", expr("block % weight")),
        frame_slots.select("number", "turn", "frame_slot"),
        ["number", "turn"],
        metrics["size"],
    )
    frame_sql = f"cast({scheduler.frame} as decimal(19))"
    end_slot = 2**63 - 1 if metrics["end"] is None else metrics["end"]
    return scheduled_docs.withColumn(
        "slot", expr(f"block div weight * {scheduler.frame} + frame_slot")
    ).selectExpr(
        "doc_id",
        "origin.source",
        f"coalesce(weight / {scheduler.frame or 1}, 0) as target_share",
        "block",
        f"block * {frame_sql} div weight as release",
        f"((block + 1) * {frame_sql} + weight - 1) div weight as deadline",
        "slot",
        f"slot * {block_documents} + place as position",
        f"coalesce(block * {block_documents} < quota, slot < {end_slot}, false) as selected",
    )


def apply_mixing_schedule(documents: DataFrame, schedule: DataFrame) -> DataFrame:
    """Return the documents selected by a `build_mixing_schedule` schedule, with all columns, in schedule order.

    Rows with a duplicate id share the same position and are all returned.
    """
    document_structs = documents.select(col("doc_id"), struct("*").alias("document"))
    selected_docs = document_structs.join(
        schedule.filter("selected").select("doc_id", "position"), "doc_id"
    )
    return selected_docs.orderBy("position").select("document.*")


def _collect_weighted_sources(
    doc_sources: DataFrame, weights: DataFrame, block_documents: int
) -> tuple[list[Sequence], int]:
    """Collect (source, weight, quota, blocks) rows sorted by source, and return them with their size in bytes."""
    quota = F.sum("quota") if "quota" in weights.columns else lit(None)
    source_weights = weights.groupBy(
        expr("named_struct('source', string(source)) as origin")
    )
    source_weights = source_weights.agg(
        expr("bigint(sum(weight)) as weight"), quota.cast("bigint").alias("quota")
    )
    sources = (
        doc_sources.groupBy("origin")
        .count()
        .join(source_weights.filter("weight > 0"), "origin")
    )
    sources = sources.selectExpr(
        "origin.source", "weight", "quota", f"ceil(count / {block_documents}) as blocks"
    )
    sources, metrics = measured_checkpoint(sources, size=footprint("source"))
    if metrics["size"] > MAX_SOURCE_LIST_BYTES:
        raise UsageError(
            f"{metrics['rows']:,} sources are too many to schedule; group them more coarsely"
        )
    return (
        sorted(sources.collect(), key=lambda row: (row.source is None, row.source)),
        metrics["size"],
    )


def assign_frame_slots(
    spark: SparkSession, scheduler: PfairScheduler, block_counts: Sequence[int]
) -> DataFrame:
    """Compute the `frame_slot` per source `number` and `turn`, up to the first turn with no block remaining.

    The range size balances per-range work against the sequential state propagation step, so that no task does more
    than about sqrt(slots * sources) work.
    """
    num_slots = min(
        scheduler.frame,
        max(
            (
                scheduler.deadline(index, count - 1)
                for index, count in enumerate(block_counts)
            ),
            default=0,
        ),
    )
    range_size = max(LEAST_RANGE_SLOTS, math.isqrt(num_slots * len(block_counts)))
    shared = spark.sparkContext.broadcast((scheduler, np.array(block_counts)))
    num_partitions = max(-(-num_slots // range_size), 1)
    ranges = spark.range(0, num_slots, range_size, num_partitions).selectExpr(
        "id as start", f"least(id + {range_size}, {num_slots}) as stop"
    )
    spare_slots = map_partitions(
        ranges,
        partial(_compute_spare_slots, shared),
        "start bigint, stop bigint, spare array<bigint>",
    )
    range_states = map_groups(
        spare_slots,
        [],
        partial(_propagate_range_state, shared),
        "start bigint, stop bigint, ahead array<int>",
    )
    partitioned_ranges = range_states.repartitionById(
        num_partitions, expr(f"int(start div {range_size})")
    )
    return map_partitions(
        partitioned_ranges,
        partial(_schedule_ranges, shared),
        "number int, turn bigint, frame_slot bigint",
    )


def _to_slot_ranges(rows: pa.Table | pa.RecordBatch) -> list[range]:
    return list(map(range, rows["start"].to_pylist(), rows["stop"].to_pylist()))


def _compute_spare_slots(
    shared: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    scheduler, _ = shared.value
    for batch in batches:
        yield *batch.columns, list(map(scheduler.spare_slots, _to_slot_ranges(batch)))


def _propagate_range_state(shared: Broadcast, table: pa.Table) -> Columns:
    (scheduler, _), table, ahead_by_range = shared.value, table.sort_by("start"), [[]]
    for slots, spare_slots in zip(_to_slot_ranges(table), table["spare"]):
        ahead_by_range.append(
            list(
                scheduler.ahead_after(
                    slots, set(ahead_by_range[-1]), spare_slots.as_py()
                )
            )
        )
    return table["start"].to_numpy(), table["stop"].to_numpy(), ahead_by_range[:-1]


def _schedule_ranges(
    shared: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    scheduler, block_counts = shared.value
    for batch in batches:
        for slots, ahead_sources in zip(
            _to_slot_ranges(batch), batch["ahead"].to_pylist()
        ):
            source_indices, turns = np.fromiter(
                scheduler.turns(slots, set(ahead_sources)), (np.int64, 2), len(slots)
            ).T
            slot_offsets = np.flatnonzero(turns <= block_counts[source_indices])
            yield source_indices[slot_offsets], turns[
                slot_offsets
            ], slot_offsets + slots.start
