import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow.compute as pc
import pytest

from flowledger.llm import (
    commonness,
    components,
    jaccard,
    jaccard_filters,
    queries,
    statements,
)
from flowledger.llm.arrays import lengths_to_offsets
from flowledger.llm.commonness import FrequencyExchange
from flowledger.llm.jaccard_filters import Cell, find_similar_pairs
from flowledger.sources.scratch import spool
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    TEXT_SCHEMA,
    query_duckdb,
    perturb_text,
    compute_connected_components,
    generate_text,
    with_clashing_columns,
)


def brute_force_clusters(rows, threshold=Fraction(3, 4), width=5):
    shingles = {}
    for doc_id, text in rows:
        words = (text or "").encode().lower().split()
        shingles[doc_id] = {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, 1))
            if words
        }
    pairs = combinations((doc_id for doc_id in shingles if shingles[doc_id]), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if len(shingles[a] & shingles[b]) >= threshold * len(shingles[a] | shingles[b])
    ]
    groups = compute_connected_components(list(shingles), edges)
    return [(doc_id, len(shingles[doc_id]), *groups[doc_id]) for doc_id in shingles]


def make_near_duplicate_corpus():
    """Build a corpus with near-threshold pairs, a dense cluster, a long chain, exact duplicates and shared boilerplate."""
    boilerplate = generate_text(60, 1)
    cluster_text = generate_text(120, 2)
    chain_words = generate_text(400, 3).split()
    texts = [
        perturb_text(generate_text(80, seed % 12 + 10), seed % 7, seed)
        for seed in range(120)
    ]
    texts += [perturb_text(cluster_text, seed % 5, seed) for seed in range(90)]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 10)]
    texts += [f"{generate_text(seed, seed + 100)} {boilerplate}" for seed in range(50)]
    random.Random(0).shuffle(texts)
    return list(enumerate(texts, -20))


def test_sample_corpus_matches_sql(spark, medium_tables):
    expected = query_duckdb(medium_tables, statements.NEAR_DUPLICATE_GROUPS_SQL)
    assert_same_rows(queries.near_duplicate_groups(spark, medium_tables), expected)


@pytest.mark.parametrize(
    "threshold, width, few",
    [(0.75, 5, 10**6), (0.5, 2, 0)],
    ids=["in one task", "contracted"],
)
def test_split_cells_find_each_edge_once(
    frame, monkeypatch, nothing_fits_a_broadcast, threshold, width, few
):
    monkeypatch.setattr(jaccard, "CELL_SETS", 8)
    monkeypatch.setattr(components, "ONE_TASK_BRIDGES", few)
    rows = make_near_duplicate_corpus()
    result_df = jaccard.group_similar_documents(
        frame(rows, TEXT_SCHEMA), threshold, width
    )
    assert_same_rows(result_df, brute_force_clusters(rows, Fraction(threshold), width))


def test_multilevel_exchange_and_tiling_do_not_change_results(frame, monkeypatch):
    for module, name, value in (
        (commonness, "FAN_OUT", 2),
        (jaccard, "CELL_SETS", 4),
        (jaccard, "TILE_CELLS", 2),
    ):
        monkeypatch.setattr(module, name, value)
    rows = make_near_duplicate_corpus()
    assert_same_rows(
        jaccard.group_similar_documents(frame(rows, TEXT_SCHEMA)),
        brute_force_clusters(rows),
    )


def test_multilevel_exchange_returns_global_frequencies_to_every_block(frame):
    rng = np.random.default_rng(0)
    exchange = FrequencyExchange(levels=3, fan_out=3)
    checkpointed_dfs = []
    shingle_pool = rng.integers(0, 2**64, 400, np.uint64)
    shingle_sets = [
        np.unique(shingle_pool[rng.zipf(1.3, 150) % 400]) for _ in range(25)
    ]
    doc_frequencies = Counter(np.concatenate(shingle_sets).tolist())

    def checkpoint(packets_df):
        checkpointed_dfs.append(spool(packets_df))
        return checkpointed_dfs[-1]

    blocks_df = frame(
        [(block, shingles.tobytes()) for block, shingles in enumerate(shingle_sets)],
        "block bigint, shingles binary",
    )
    responses = exchange.replies(blocks_df, checkpoint).toArrow()
    for block, shingles in enumerate(shingle_sets):
        log_frequencies = commonness.decode_frequency_responses(
            shingles, responses.filter(pc.field("receiver") == block)
        )
        assert log_frequencies.tolist() == [
            int(4 * np.log2(doc_frequencies[shingle])) for shingle in shingles.tolist()
        ]
    assert len(checkpointed_dfs) == 2 and all(
        packets_df.count() <= 27 * 3 for packets_df in checkpointed_dfs
    )


@pytest.mark.parametrize(
    "blocks, levels", [(1, 1), (256, 1), (257, 2), (159_000, 3), (16_000_000, 3)]
)
def test_packet_count_scales_linearly_with_block_count(blocks, levels):
    exchange = FrequencyExchange.among(blocks)
    assert exchange.levels == levels and exchange.fan_out <= commonness.FAN_OUT
    assert blocks <= exchange.fan_out**exchange.levels < 1.2 * blocks


@pytest.mark.parametrize("crowd", [160, 320])
def test_dense_cluster_yields_unique_pairs_with_bounded_tile_size(frame, crowd):
    schema = (
        "cell bigint, token array<bigint>, smallest array<bigint>, reach array<bigint>"
    )
    index_df = jaccard._build_tiled_index(
        frame(
            [(cell, [*range(30)], [90] * 30, [120] * 30) for cell in range(crowd)],
            schema,
        ),
        spool,
    )
    max_group_size = (
        index_df.groupBy("token", "first", "second")
        .count()
        .selectExpr("max(count)")
        .first()[0]
    )
    assert max_group_size == 2 * jaccard.TILE_CELLS
    assert sorted(map(tuple, jaccard._candidates(index_df).collect())) == list(
        combinations(range(crowd), 2)
    )


def test_each_text_is_shingled_once(spark, frame, monkeypatch):
    shingled_count = spark.sparkContext.accumulator(0)
    original_shingle = jaccard._shingle

    def counting_shingle(width, texts):
        shingled_count.add(len(texts))
        return original_shingle(width, texts)

    monkeypatch.setattr(jaccard, "_shingle", counting_shingle)
    jaccard.group_similar_documents(
        spool(frame(make_near_duplicate_corpus()[:40], TEXT_SCHEMA))
    )
    assert shingled_count.value == 40


def test_handles_edge_case_rows(frame):
    long_text = generate_text(150_000, 4)
    texts = [
        None,
        "",
        " \t\n",
        " \t\n",
        "one",
        "ONE\x0b",
        "one two",
        "É",
        "é",
        "a\xa0b",
        "a b",
    ]
    texts += [
        "x" * 99,
        "x" * 98 + "y",
        "a b c d e f g",
        "a b c d e f g h",
        "b c d e f g h i j",
    ]
    texts += ["go " * 50, "go " * 5, long_text, perturb_text(long_text, 900, 5)]
    rows = list(enumerate(texts))
    result_df = jaccard.group_similar_documents(
        with_clashing_columns(
            frame([*rows, (None, "one"), (99, "z"), (99, "z")], TEXT_SCHEMA)
        )
    )
    expected = brute_force_clusters(rows)
    assert expected[14] == (
        14,
        4,
        13,
        1,
    ), "a similarity of exactly three quarters links"
    assert_same_rows(result_df, [*expected, (99, 1, 99, 1), (99, 1, 99, 1)])


def test_handles_empty_input(frame):
    assert jaccard.group_similar_documents(frame([], TEXT_SCHEMA)).count() == 0


def make_cell(token_sets):
    sizes = np.array([len(tokens) for tokens in token_sets])
    sorted_tokens = np.concatenate([sorted(tokens) for tokens in token_sets])
    return Cell(
        np.arange(len(token_sets)),
        np.ones_like(sizes),
        sizes,
        lengths_to_offsets(sizes),
        sorted_tokens,
    )


@pytest.mark.parametrize("threshold", [Fraction(1, 3), Fraction(3, 4), Fraction(1)])
def test_filters_have_no_false_negatives(threshold):
    rng = random.Random(1)
    left, right = (
        [set(rng.sample(range(14), rng.randint(1, 13))) for _ in range(150)]
        for _ in range(2)
    )
    actual = find_similar_pairs(
        Cell.unpack(make_cell(left).pack()), make_cell(right), threshold
    )
    expected = {
        (i, j)
        for i, a in enumerate(left)
        for j, b in enumerate(right)
        if len(a & b) >= threshold * len(a | b)
    }
    assert sorted(zip(*actual)) == sorted(expected)


def test_each_filter_prunes_a_candidate_before_verification(monkeypatch):
    base = list(range(100, 300, 10))
    candidates = {
        "length": base[:10],
        "prefix": [*range(6), *base[6:]],
        "position": [*range(5), *base[5:]],
        "suffix": [*base[:6], *range(151, 160), *range(161, 166)],
        "similar": [*base[:-1], 999],
    }
    candidates_per_call = []
    original_overlaps = jaccard_filters._overlaps

    def spy_overlaps(left, right, pairs, prefixes_only):
        candidates_per_call.append(pairs[1].tolist())
        return original_overlaps(left, right, pairs, prefixes_only)

    monkeypatch.setattr(jaccard_filters, "_overlaps", spy_overlaps)
    assert find_similar_pairs(
        make_cell([base]), make_cell(candidates.values()), Fraction(3, 4)
    )[1].tolist() == [4]
    assert candidates_per_call == [[1, 2, 3, 4], [4]]
