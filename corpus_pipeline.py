"""Build a tokenized training mixture from raw documents: filter, deduplicate, mix and tokenize.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All but the last return
the columns of `docs`, including any extra columns. Every stage handles texts of any length without truncation,
accepts extra columns regardless of their names or null values, and returns an empty table for empty input.

    spark-submit corpus_pipeline.py TABLES OUTPUT
"""

from __future__ import annotations

import argparse
import hashlib

from pyspark.sql import DataFrame, SparkSession

from flowledger.llm import bpe
from flowledger.llm.exact import find_exact_duplicates
from flowledger.llm.frames import filter_kept_documents, with_storage_position
from flowledger.llm.jaccard import group_similar_documents
from flowledger.llm.mixing import (
    build_mixing_schedule,
    apply_mixing_schedule,
    compute_temperature_weights,
)
from flowledger.llm.quality import fit_quality_model, labels_to_grades
from flowledger.llm.queries import BYTE_TOKENIZER_FILE, read_table
from flowledger.llm.tokenizing import read_tokenizer, resolve_tokenizer_path
from flowledger.session import build_session, scratch_path
from flowledger.sources.files import HadoopPath
from flowledger.sources.tables import table_path


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that a classifier trained on the `labels` table rates more likely clean than junk or toxic.

    Null texts, texts without words and rows with a null id are dropped, and rows are deduplicated by id. A text
    exactly on the decision boundary is kept. If no document has a label, all other texts are kept.
    """
    model = fit_quality_model(
        docs, labels_to_grades(read_table(spark, sf_dir, "labels"))
    )
    return filter_kept_documents(docs, model.predict(docs))


def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate identical texts, ignoring ASCII case, and keep the document with the highest id.

    Null text is treated as empty. Rows with a null id are dropped, and rows are deduplicated by id.
    """
    return filter_kept_documents(docs, find_exact_duplicates(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each cluster of near-duplicates.

    Null texts and texts without words never match and are kept. Rows with a null id are dropped, and rows are
    deduplicated by id.
    """
    return filter_kept_documents(
        docs,
        group_similar_documents(docs).selectExpr(
            "doc_id", "doc_id = component_id as kept"
        ),
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample sources that exceed their temperature-weighted share, and sort the result into training order.

    Null is treated as a regular source, and text content is ignored. Rows with a null id are dropped. Rows that
    share an id count as one document and are kept or dropped together.
    """
    return apply_mixing_schedule(
        docs, build_mixing_schedule(docs, compute_temperature_weights(docs))
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids, packed as little-endian uint32, with digests of the ids and the decoded text.

    `position` is the document's position in the stored mixture, and therefore in training; it is null if `docs`
    was not read from Parquet. Null text is treated as empty and yields no tokens. Each input row produces one
    output row, even if its id is null or duplicated.
    """
    encoded_df = bpe.round_trip(
        with_storage_position(docs),
        resolve_tokenizer_path(BYTE_TOKENIZER_FILE),
        carried=["position"],
    )
    return encoded_df.selectExpr("doc_id", *bpe.DIGEST_EXPRS, "packed_ids", "position")


STAGES = [
    ("quality", drop_low_quality),
    ("exact_dedup", drop_exact_duplicates),
    ("near_dedup", drop_near_duplicates),
    ("mix", mix),
    ("tokenize", tokenize),
]


def fingerprint(spark: SparkSession, sf_dir: str) -> dict:
    """Return a fingerprint of a run's inputs: the document and label file versions, and the tokenizer hash."""
    table_paths = (
        HadoopPath(spark, table_path(sf_dir, name)) for name in ("documents", "labels")
    )
    tokenizer_hash = hashlib.sha256(
        read_tokenizer(spark, resolve_tokenizer_path(BYTE_TOKENIZER_FILE)).encode()
    ).hexdigest()
    return {"tokenizer": tokenizer_hash} | {
        path.qualified(): path.version() for path in table_paths
    }


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the stages on the `documents` table, checkpointing each result to Parquet and reading it back.

    Given the `output_dir` of an interrupted run, resume after the last completed stage, provided that the inputs
    and the stages up to that one are unchanged. Other outputs in the directory are left untouched.
    """
    output_dir = output_dir or scratch_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    input_fingerprint = fingerprint(spark, sf_dir)
    for stage_number, (name, stage) in enumerate(STAGES, 1):
        manifest = HadoopPath(spark, f"{output_dir}/{stage_number}-{name}.json")
        lineage = input_fingerprint | {
            "stages": [stage_name for stage_name, _ in STAGES[:stage_number]]
        }
        if (manifest.read_json() or {}).get("made_from") != lineage:
            attempt_dir = (
                f"{stage_number}-{name}-{len(HadoopPath(spark, output_dir).folders())}"
            )
            stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{attempt_dir}")
            manifest.write_json({"table": attempt_dir, "made_from": lineage})
        docs = spark.read.parquet(f"{output_dir}/{manifest.read_json()['table']}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a tokenized training mixture."
    )
    parser.add_argument(
        "tables", help="the folder of documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="the folder for each stage's table")
    arguments = parser.parse_args()
    print(
        f"{run(build_session(), arguments.tables, arguments.output).count()} documents tokenized"
    )
