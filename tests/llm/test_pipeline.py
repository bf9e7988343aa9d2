"""The junk and the rude words here are made up for the tests."""

from collections import Counter

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from flowledger.llm.mixing import build_mixing_schedule, compute_temperature_weights
from flowledger.llm.queries import BYTE_TOKENIZER_FILE
from flowledger.llm.tokenizing import resolve_tokenizer_path
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    perturb_text,
    generate_text,
    with_clashing_columns,
)

LABEL_SCHEMA = "doc_id bigint, quality int, toxic int"


def test_stages_drop_expected_documents_and_resume_after_interruption(
    spark, frame, tmp_path, monkeypatch
):
    clean = {doc_id: generate_text(150, doc_id) for doc_id in range(400)} | {
        399: generate_text(60_000, 399)
    }
    low_quality = {
        doc_id: generate_text(150, doc_id).replace(" ", "### ")
        for doc_id in range(400, 440)
    } | {440: None, 441: ""}
    toxic = {
        doc_id: generate_text(150, doc_id) + " grobnak" * 6
        for doc_id in range(450, 490)
    }
    exact_duplicates = {500: clean[1], 501: clean[1], 502: clean[2]}
    near_duplicates = {
        600: perturb_text(clean[3], 2, 1),
        601: perturb_text(clean[4], 2, 2),
    }
    texts = clean | low_quality | toxic | exact_duplicates | near_duplicates
    sources = ["hot"] * 8 + ["small", None]
    rows = [
        (doc_id, text, None, sources[doc_id % 10], None)
        for doc_id, text in texts.items()
    ]
    documents = with_clashing_columns(
        frame(
            [*rows, rows[7], (None, generate_text(150, 999), "en", "hot", 1)],
            DOCUMENT_SCHEMA,
        )
    )
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    labels = [
        (doc_id, int(doc_id not in low_quality), int(doc_id in toxic))
        for doc_id in texts
        if doc_id % 2
    ]
    frame(labels, LABEL_SCHEMA).write.parquet(f"{tmp_path}/labels.parquet")

    def raise_interrupted(*_):
        raise InterruptedError

    stages = corpus_pipeline.STAGES
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [*stages[:2], (stages[2][0], raise_interrupted)]
    )
    with pytest.raises(InterruptedError):
        corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out")
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [*((name, raise_interrupted) for name, _ in stages[:2]), *stages[2:]],
    )
    result = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out")
    token_counts = dict(result.select("doc_id", "n_tokens").collect())

    stage_outputs = [
        spark.read.parquet(str(path))
        for path in sorted((tmp_path / "out").glob("[1-4]-*/"))
    ]
    assert all(df.dtypes == documents.dtypes for df in stage_outputs)
    quality_ids, exact_dedup_ids, near_dedup_ids, mixed_ids = (
        sorted(row.doc_id for row in df.select("doc_id").collect())
        for df in stage_outputs
    )
    assert quality_ids == sorted(clean | exact_duplicates | near_duplicates)
    assert exact_dedup_ids == [
        doc_id for doc_id in quality_ids if doc_id not in (1, 2, 500)
    ]
    assert near_dedup_ids == [
        doc_id for doc_id in exact_dedup_ids if doc_id not in near_duplicates
    ]
    assert {
        sources[doc_id % 10] for doc_id in set(near_dedup_ids) - set(mixed_ids)
    } == {"hot"}
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(BYTE_TOKENIZER_FILE))
    assert token_counts == {
        doc_id: len(tokenizer.encode(texts[doc_id]).ids) for doc_id in mixed_ids
    }
    schedule = (
        build_mixing_schedule(
            stage_outputs[2], compute_temperature_weights(stage_outputs[2])
        )
        .filter("selected")
        .orderBy("position")
    )
    expected_order = enumerate(row.doc_id for row in schedule.collect())
    assert sorted(result.select("position", "doc_id").collect()) == list(expected_order)


@pytest.mark.parametrize("changed", ["documents", "labels"])
def test_stages_rerun_when_inputs_change(spark, tmp_path, monkeypatch, changed):
    def union_labels(spark, docs, input_dir):
        return docs.union(spark.read.parquet(f"{input_dir}/labels.parquet"))

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("both", union_labels), ("same", lambda spark, docs, input_dir: docs)],
    )
    for name in ("documents", "labels"):
        spark.range(1).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out").count() == 2
    spark.range(5).write.parquet(f"{tmp_path}/{changed}.parquet", "append")
    assert corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out").count() == 7


def test_tokenize_preserves_row_order_across_uneven_files(spark, tmp_path):
    documents = spark.range(0, 500, 1, 3).selectExpr(
        "499 - id as doc_id",
        "repeat('word ', int(id)) as text",
        "7 as position",
        "'x' as file",
        "1 as _metadata",
    )
    documents.write.option("maxRecordsPerFile", 40).parquet(f"{tmp_path}/mixed")
    result = corpus_pipeline.tokenize(
        spark, spark.read.parquet(f"{tmp_path}/mixed"), str(tmp_path)
    )
    assert sorted(result.select("position", "doc_id").collect()) == [
        (position, 499 - position) for position in range(500)
    ]


def test_handles_empty_input(spark, frame, tmp_path):
    frame([], DOCUMENT_SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    frame([], LABEL_SCHEMA).write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("quality", [4, 5, 6, 7, 8]),
        ("exact_dedup", [2, 3, 5, 6, 7, 8]),
        ("near_dedup", [1, 2, 3, 4, 7, 8]),
        ("mix", [1, 2, 3, 4, 5, 6, 7, 7, 8]),
        ("tokenize", [None, 1, 2, 3, 4, 5, 6, 7, 7, 8]),
    ],
)
def test_each_stage_handles_edge_case_rows_in_isolation(
    spark, frame, tmp_path, name, kept
):
    shared_text = generate_text(150, 1)
    duplicate_row_text = generate_text(150, 2)
    texts = [
        (None, generate_text(150, 3)),
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, shared_text),
        (5, shared_text),
        (6, perturb_text(shared_text, 2, 1)),
    ]
    texts += [
        (7, duplicate_row_text),
        (7, duplicate_row_text),
        (8, generate_text(60_000, 4)),
    ]
    documents = with_clashing_columns(
        frame(
            [(doc_id, text, None, None, None) for doc_id, text in texts],
            DOCUMENT_SCHEMA,
        )
    )
    frame([(4, None, None), (None, 1, 0)], LABEL_SCHEMA).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    result = dict(corpus_pipeline.STAGES)[name](spark, documents, str(tmp_path))
    assert Counter(row.doc_id for row in result.collect()) == Counter(kept)
    assert name == "tokenize" or result.dtypes == documents.dtypes
