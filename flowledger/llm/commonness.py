"""Compute shingle document frequencies and return them to each block of documents without joining on shingles.

Each block counts its shingles locally and sends one request (a *packet*) per hash range. The response holds one
byte per shingle, in request order. A shingle that occurs in every document therefore costs one entry per block.

Each sender emits at most `FAN_OUT` requests. With more blocks than that, intermediate relays aggregate them: each
merges up to that many requests for one range, forwards requests for that many subranges, and routes the responses
back. Each relay level has about as many tasks as there are blocks, and each task is about the size of a block.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from flowledger.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    run_start_mask,
    unique_counts,
)
from flowledger.llm.frames import CheckpointFn
from flowledger.llm.tasks import Columns, column, map_cogroups, map_groups

FAN_OUT = 256
# `commonness` is the log document frequency, quantized to this many steps per doubling; 0 means one document.
STEPS_PER_DOUBLING = 4

_REQUEST_SCHEMA = "bucket bigint, sender bigint, keys binary, counts binary"
_RESPONSE_SCHEMA = "receiver bigint, part bigint, commonness binary"


@dataclass(frozen=True)
class FrequencyExchange:
    """A count aggregation over `levels` stages, each of which splits a hash range into `fan_out` subranges."""

    levels: int
    fan_out: int

    @classmethod
    def among(cls, num_blocks: int) -> FrequencyExchange:
        levels = next(levels for levels in count(1) if FAN_OUT**levels >= num_blocks)
        return cls(
            levels,
            next(fan_out for fan_out in count(1) if fan_out**levels >= num_blocks),
        )

    def replies(self, blocks_df: DataFrame, checkpoint: CheckpointFn) -> DataFrame:
        """Return rows for `decode_frequency_responses`, keyed by `receiver`, given each document's `block` and distinct `shingles`."""
        return self._answer(
            map_groups(blocks_df, ["block"], self._count_block, _REQUEST_SCHEMA),
            1,
            checkpoint,
        )

    def _answer(
        self, packets: DataFrame, level: int, checkpoint: CheckpointFn
    ) -> DataFrame:
        if level == self.levels:
            return map_groups(packets, ["bucket"], _aggregate_bucket, _RESPONSE_SCHEMA)
        packets = checkpoint(packets).selectExpr(
            "*", f"sender div {self.fan_out} as relay"
        )
        forwarded_df = map_groups(
            packets,
            ["bucket", "relay"],
            partial(self._pass_on, level + 1),
            _REQUEST_SCHEMA,
        )
        responses_df = self._answer(forwarded_df, level + 1, checkpoint).selectExpr(
            "*", f"part div {self.fan_out} as whole"
        )
        return map_cogroups(
            packets,
            ["bucket", "relay"],
            responses_df,
            ["whole", "receiver"],
            _route_responses,
            _RESPONSE_SCHEMA,
        )

    def _count_block(self, block: pa.Table) -> Columns:
        return self._packets(
            1,
            block["block"][0].as_py(),
            *unique_counts(flatten_bytes(column(block, "shingles"))[0].view("<u8")),
        )

    def _pass_on(self, level: int, packets: pa.Table) -> Columns:
        shingles, inverse_indices = np.unique(
            flatten_bytes(column(packets, "keys"))[0].view("<u8"), return_inverse=True
        )
        totals = np.bincount(
            inverse_indices, flatten_bytes(column(packets, "counts"))[0].view("<u4")
        )
        return self._packets(
            level, packets["relay"][0].as_py(), shingles, np.minimum(totals, 2**32 - 1)
        )

    def _packets(
        self, level: int, sender: int, shingles: np.ndarray, counts: np.ndarray
    ) -> Columns:
        """Build one request per hash bucket.

        The last level truncates keys to 32 bits. Collisions only overestimate frequency, equally for all blocks.
        """
        bucket = ((shingles >> 32) * np.uint64(self.fan_out**level) >> 32).astype(
            np.int64
        )
        starts = np.flatnonzero(run_start_mask(bucket))
        payloads = shingles.astype(
            "<u4" if level == self.levels else "<u8"
        ), counts.astype("<u4")
        binary_columns = (
            to_binary_array(values, np.append(starts, len(bucket)))
            for values in payloads
        )
        return bucket[starts], np.full(len(starts), sender), *binary_columns


def decode_frequency_responses(shingles: np.ndarray, replies: pa.Table) -> np.ndarray:
    """Return each requested shingle's quantized log frequency. Responses align with the sorted distinct shingles."""
    response_values, _ = flatten_bytes(column(replies.sort_by("part"), "commonness"))
    order = np.argsort(shingles)
    log_frequencies = np.empty(len(shingles), np.uint8)
    log_frequencies[order] = response_values[
        np.cumsum(run_start_mask(shingles[order])) - 1
    ]
    return log_frequencies


def _aggregate_bucket(packets: pa.Table) -> Columns:
    keys, offsets = flatten_bytes(column(packets, "keys"))
    counts = flatten_bytes(column(packets, "counts"))[0].view("<u4")
    sorted_entries = np.sort(
        keys.view("<u4").astype(np.uint64) << 32
        | np.arange(len(counts), dtype=np.uint64)
    )
    source_indices = sorted_entries.astype(np.uint32)
    starts = np.flatnonzero(run_start_mask(sorted_entries >> 32))
    totals = np.add.reduceat(counts[source_indices], starts, dtype=np.int64)
    quantized_totals = np.minimum(STEPS_PER_DOUBLING * np.log2(totals), 127).astype(
        np.uint8
    )
    log_frequencies = np.empty(len(counts), np.uint8)
    log_frequencies[source_indices] = np.repeat(
        quantized_totals, np.diff(starts, append=len(counts))
    )
    return (
        column(packets, "sender"),
        column(packets, "bucket"),
        to_binary_array(log_frequencies, offsets // 4),
    )


def _route_responses(packets: pa.Table, replies: pa.Table) -> Columns:
    keys, offsets = flatten_bytes(column(packets, "keys"))
    log_frequencies = decode_frequency_responses(keys.view("<u8"), replies)
    return (
        column(packets, "sender"),
        column(packets, "bucket"),
        to_binary_array(log_frequencies, offsets // 8),
    )
