"""Corpus test helpers: synthetic text generation and DuckDB queries over the sample tables."""

from __future__ import annotations

import random

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from flowledger.sources.tables import table_path

TEXT_SCHEMA = "doc_id bigint, text string"
DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
INTERNAL_COLUMN_NAMES = (
    "_salt block cell component_id count digest fingerprint grade keep_id kept length payload position prefix score "
    "slot start token_ids weight"
).split()


def generate_text(
    words: int, seed: int, syllables: str = "an er ing on th re st ed ly ou"
) -> str:
    rng = random.Random(seed)
    syllable_pool = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_pool, k=rng.randint(1, 4))) for _ in range(words)
    )


def perturb_text(text: str, num_edits: int, seed: int) -> str:
    """Return the text with random word substitutions, deletions and insertions."""
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 1)] = [f"x{rng.random()}"] * rng.randint(
            0, 1
        )
    return " ".join(words)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' intermediate and output columns."""
    return df.withColumns(dict.fromkeys(INTERNAL_COLUMN_NAMES, lit("in the way")))


def read_sample_rows(source_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(table_path(source_dir, table_name)).to_pylist()


def query_duckdb(source_dir: str, statement: str) -> list[tuple]:
    with duckdb.connect() as connection:
        for table_name in ("documents", "embeddings"):
            connection.register(
                table_name, pq.read_table(table_path(source_dir, table_name))
            )
        return connection.sql(statement).fetchall()


def compute_connected_components(
    ids: list[int], edges: list[tuple[int, int]]
) -> dict[int, tuple[int, int]]:
    """Map each node ID to the minimum ID in its connected component and the node's degree."""
    components = {node: {node} for node in ids}
    degrees = dict.fromkeys(ids, 0)
    for src, dst in edges:
        degrees[src], degrees[dst] = degrees[src] + 1, degrees[dst] + 1
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components.update(dict.fromkeys(components[dst], components[src]))
    return {node: (min(components[node]), degrees[node]) for node in ids}
