"""Queries that apply each corpus operator, with its production settings, to a full table in `source_dir`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from flowledger.llm import bpe, token_store, warc
from flowledger.llm.embeddings import group_similar_vectors
from flowledger.llm.exact import find_exact_duplicates, text_digest
from flowledger.llm.jaccard import group_similar_documents
from flowledger.llm.language import fit_language_model
from flowledger.llm.mixing import build_mixing_schedule, compute_temperature_weights
from flowledger.llm.packing import pack_texts, explode_sequence_chunks
from flowledger.llm.quality import fit_quality_model, labels_to_grades
from flowledger.llm.resampling import fit_importance_model, resample
from flowledger.llm.secrets import (
    SECRET_KINDS,
    LITERAL_KIND,
    SECRET_PATTERNS,
    find_secrets,
)
from flowledger.llm.tokenizing import resolve_tokenizer_path
from flowledger.session import scratch_path
from flowledger.sources.tables import table_path

BYTE_TOKENIZER_FILE = "byte_bpe_50k.json"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1
PACKED_END_ID = 0


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(source_dir, name))


def archive_round_trip(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives and return each record's metadata as read by the fault-tolerant reader."""
    output_dir = output_dir or scratch_path(spark, "archives")
    warc.write_archives(read_table(spark, source_dir, "pages"), output_dir)
    return warc.extract_archived_pages(
        warc.read_archives(spark, output_dir, payloads=False)
    )


def source_schedule(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's position in the mixing schedule.

    Large sources are downsampled to square-root proportions, and the others are kept in full.
    """
    documents = read_table(spark, source_dir, "documents")
    return build_mixing_schedule(documents, compute_temperature_weights(documents))


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group documents whose five-word shingles have a Jaccard similarity of at least 0.75."""
    return group_similar_documents(read_table(spark, source_dir, "documents"))


def secret_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's secret count per pattern, and all its `spans` formatted as `kind:start:end`.

    `base_sha256` hashes the full-match spans of the three patterns, so two scans can be compared without revealing
    where the secrets are. `values_sha256` does the same for the spans of the secret values, excluding their names.
    """

    def format_spans_sql(findings_sql: str, start_field: str = "start") -> str:
        spans_sql = f"transform({findings_sql}, f -> (f.{start_field} as start, array_position(array{SECRET_KINDS}, f.kind), f.kind, f.end))"
        return f"array_join(transform(array_sort({spans_sql}), s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    pattern_findings_sql = f"filter(findings, f -> f.kind != '{LITERAL_KIND}')"
    return find_secrets(read_table(spark, source_dir, "documents")).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(findings, f -> f.kind = '{kind}'))) as n_{kind}"
            for kind in SECRET_PATTERNS
        ),
        f"sha2({format_spans_sql(pattern_findings_sql)}, 256) as base_sha256",
        f"{format_spans_sql('findings')} as spans",
        f"sha2({format_spans_sql(pattern_findings_sql, 'value_start')}, 256) as values_sha256",
    )


def language_predictions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train a language classifier on two thirds of the documents and predict on all. The other third is `held_out`."""
    documents = read_table(spark, source_dir, "documents")
    held_out = expr("crc32(string(doc_id)) % 3 = 1")
    predictions = fit_language_model(documents.filter(~held_out)).predict(documents)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def bpe_round_trip(
    spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte-level BPE token count, with digests of the token IDs and the decoded text."""
    documents = read_table(spark, source_dir, "documents")
    return bpe.round_trip(
        documents, resolve_tokenizer_path(BYTE_TOKENIZER_FILE, tokenizer_dir)
    ).selectExpr("doc_id", *bpe.DIGEST_EXPRS)


def quality_grades(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train a quality model on the labels and score every document. One fifth of the labels are `held_out`."""
    documents = read_table(spark, source_dir, "documents")
    held_out = expr("crc32(string(doc_id)) % 5 = 0")
    ratings = labels_to_grades(read_table(spark, source_dir, "labels")).filter(
        ~held_out
    )
    return (
        fit_quality_model(documents, ratings)
        .predict(documents)
        .withColumn("held_out", held_out)
    )


def token_store_round_trip(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Tokenize all documents into a token store, read them back, and return each one's offset, length and checksum."""
    output_dir = output_dir or scratch_path(spark, "tokens")
    tokenizer_path = resolve_tokenizer_path(WORD_TOKENIZER_FILE, tokenizer_dir)
    token_store.write_texts(
        read_table(spark, source_dir, "documents"),
        output_dir,
        tokenizer_path,
        END_OF_DOCUMENT_ID,
    )
    return token_store.read_documents(spark, output_dir, packed=True).selectExpr(
        "doc_id",
        "start",
        "octet_length(token_ids) div 4 as n_tokens",
        "crc32(token_ids) as ids_crc32",
    )


def embedding_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group vectors with the same label and a cosine similarity of at least 0.98, and keep the first of each group."""
    return group_similar_vectors(read_table(spark, source_dir, "embeddings"))


def exact_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group documents that are identical ignoring ASCII case, and include a digest of each lowercased text."""
    documents = read_table(spark, source_dir, "documents")
    return find_exact_duplicates(
        documents, text_sha256=text_digest(col("text").cast("string"))
    )


def importance_sample(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weight documents by lexical similarity to the benchmark, and sample 10% of those that meet the minimum length."""
    documents = read_table(spark, source_dir, "documents")
    model = fit_importance_model(documents, read_table(spark, source_dir, "benchmark"))
    return resample(model.weigh(documents)).select(
        "doc_id", "n_features", "weight", "score", "rank"
    )


def packed_chunks(
    spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 2,048-token sequences, and return each chunk's position and checksum."""
    documents = read_table(spark, source_dir, "documents")
    sequences = pack_texts(
        documents,
        resolve_tokenizer_path(BYTE_TOKENIZER_FILE, tokenizer_dir),
        end_id=PACKED_END_ID,
    )
    return explode_sequence_chunks(sequences).selectExpr(
        "doc_id",
        "piece",
        "start",
        "length",
        "crc32(token_ids) as ids_crc32",
        "sequence_id",
        "offset",
    )
