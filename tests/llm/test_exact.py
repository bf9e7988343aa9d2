from pyspark.sql import functions as F
from pyspark.sql.functions import lit, raise_error, sha2, when

from flowledger.llm import exact, queries, statements
from flowledger.llm.frames import (
    filter_kept_documents,
    with_group_aggregates,
    checkpoint_scope,
)
from flowledger.session import get_checkpoint_dir
from flowledger.sources.files import HadoopPath
from tests.comparing import assert_same_rows
from tests.llm.corpora import TEXT_SCHEMA, query_duckdb, with_clashing_columns


def test_sample_corpus_matches_sql(spark, medium_tables):
    assert_same_rows(
        queries.exact_duplicate_groups(spark, medium_tables),
        query_duckdb(medium_tables, statements.EXACT_DUPLICATE_GROUPS_SQL),
    )


def test_handles_edge_case_rows(frame):
    long_text = "word " * 200_000
    rows = [
        (1, None),
        (2, ""),
        (3, "Été"),
        (4, "été"),
        (5, "ÉTé"),
        (6, long_text + "a"),
        (7, long_text + "b"),
    ]
    rows += [
        (8, long_text.upper() + "A"),
        (9, "twice"),
        (9, "twice"),
        (None, "twice"),
        (10, "twice "),
    ]
    result_df = exact.find_exact_duplicates(
        with_clashing_columns(frame(rows, TEXT_SCHEMA))
    )
    assert_same_rows(
        result_df,
        [
            *[
                (1, 2, 2, False),
                (2, 2, 2, True),
                (3, 5, 2, False),
                (4, 4, 1, True),
                (5, 5, 2, True),
                (6, 8, 2, False),
            ],
            *[
                (7, 7, 1, True),
                (8, 8, 2, True),
                (9, 9, 2, True),
                (9, 9, 2, True),
                (10, 10, 1, True),
            ],
        ],
    )
    assert exact.find_exact_duplicates(frame([], TEXT_SCHEMA)).count() == 0


def test_hashes_full_text_only_when_length_and_prefix_match(frame, monkeypatch):
    def guarded_digest(text):
        return when(text.startswith("same"), sha2(text, 256)).otherwise(
            raise_error("hashed in vain")
        )

    monkeypatch.setattr(exact, "text_digest", guarded_digest)
    rows = enumerate(
        [
            "same start, one",
            "same start, two",
            "sane start, one",
            "short",
            "same start, one",
        ],
        1,
    )
    deduplicated_df = exact.find_exact_duplicates(
        frame(rows, TEXT_SCHEMA), prefix_characters=4
    ).filter("kept")
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [2, 3, 4, 5]


def test_saturated_prefilter_does_not_change_results(frame, monkeypatch):
    monkeypatch.setattr(exact, "SIEVE_WORDS", 1)
    result_df = exact.find_exact_duplicates(
        frame([(doc_id, f"text {doc_id % 700}") for doc_id in range(1000)], TEXT_SCHEMA)
    )
    assert sorted(row.doc_id for row in result_df.filter("kept").collect()) == list(
        range(300, 1000)
    )


def test_spreads_skewed_key_across_partitions(spark, configured):
    skewed_df = spark.range(30_000).selectExpr("id", "if(id % 3 = 0, -1, id) as key")
    with configured(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    ):
        totals_df = with_group_aggregates(
            skewed_df, ["key"], "id", size=(F.sum, lit(1))
        )
        partition_ids_df = totals_df.selectExpr("*", "spark_partition_id() as task")
        hot_key_counts = (
            partition_ids_df.filter("size = 10000").groupBy("task").count().collect()
        )
    assert (
        len(hot_key_counts) > 3
        and sum(row["count"] for row in hot_key_counts) == 10_000
    )


def test_filter_kept_documents_preserves_columns_and_deduplicates(frame, either_size):
    documents_df = frame(
        zip("abbccde", [1, 2, 2, 3, 3, None, 4]), "kept string, doc_id bigint"
    )
    keep_flags_df = documents_df.selectExpr("doc_id", "doc_id < 3 as kept")
    assert_same_rows(
        filter_kept_documents(documents_df, keep_flags_df), [("a", 1), ("b", 2)]
    )


def test_checkpoint_scope_cleans_up_and_leaves_session_config_unchanged(spark):
    checkpoint_dir = HadoopPath(spark, get_checkpoint_dir(spark))
    dirs_before = set(checkpoint_dir.folders())
    conf_before = spark.conf.getAll
    with checkpoint_scope(spark) as checkpoint:
        assert checkpoint(spark.range(10).repartition(2)).count() == 10
    assert (
        set(checkpoint_dir.folders()) <= dirs_before
        and spark.conf.getAll == conf_before
    )
