"""Tests for source mixing: targets, Sainte-Laguë quotas and sampled word counts."""

from __future__ import annotations

from collections import Counter

import pytest

from storymart.llm.apportionment import compute_capped_targets, allocate_shard_quotas
from storymart.llm.mixing import Mix, assign_cyclic_weights, mix_sources
from tests.building import make_df, collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    sort_rows,
    generate_text,
    with_conflicting_columns,
)

SCHEMA = "doc_id bigint, text string, source string"
ROWS = [
    *((doc_id, text, None) for doc_id, text in EDGE_CASE_ROWS),
    *(
        (100 + i, generate_text(i, 20 + 7 * i), "hot" if i % 3 else "Zed")
        for i in range(150)
    ),
    *[(300, "a small\nsource that runs out", "")] * 2,
    (301, None, "élan"),
]
BLOCK_SIZE = 6


def n_words(text: str | None) -> int:
    return len((text or "").encode().split())


def build_mix(spark, rows: list[tuple], **mix_options) -> Mix:
    docs = with_conflicting_columns(make_df(spark, SCHEMA, *rows))
    return mix_sources(docs, assign_cyclic_weights(docs, (5, 2, 1)), **mix_options)


@pytest.fixture(scope="module")
def mix(spark) -> Mix:
    return build_mix(spark, ROWS, block_words=BLOCK_SIZE, blocks_per_shard=5000)


@pytest.fixture(scope="module")
def usage(mix) -> list[tuple]:
    return collect_sorted_rows(mix.usage())


def test_redistributes_excess_from_capped_sources(spark):
    rows = [
        ("a", 5.0, 10),
        ("b", 2.0, 40),
        ("c", 1.0, 500),
        ("d", 2.0, 500),
        ("e", 0.0, 9),
    ]
    sources = make_df(spark, "source string, weight double, capacity bigint", *rows)
    assert [
        row[1]
        for row in collect_sorted_rows(
            compute_capped_targets(sources, 140), "source", "target"
        )
    ] == [10, 40, 30, 60, 0]
    assert [
        row[1]
        for row in collect_sorted_rows(
            compute_capped_targets(sources, 9000), "source", "target"
        )
    ] == [10, 40, 500, 500, 0]


def test_quotas_match_sequential_sainte_lague_allocation(harsh_spark):
    votes = {
        "a": 53000.0,
        "b": 24000.0,
        "c": 23000.0,
        "full": 90000.0,
        "none": 0.0,
        "tiny": 700.0,
        None: 23000.0,
    }
    max_seats = dict.fromkeys(votes, 10_000) | {"full": 5}
    allocated, expected = Counter(), Counter()
    for seat in range(9000):
        winner = max(
            (name for name in votes if allocated[name] < max_seats[name]),
            key=lambda s: votes[s] / (2 * allocated[s] + 1),
        )
        allocated[winner] += 1
        expected[seat // 700, winner] += 1
    rows = zip(votes, votes.values(), max_seats.values())
    sources = make_df(
        harsh_spark, "source string, votes double, most_seats bigint", *rows
    )
    quotas = allocate_shard_quotas(sources, 9000, 700).collect()
    assert {(row.shard, row.source): row.quota for row in quotas} == expected


def test_assigns_weights_in_code_point_order_with_nulls_last(mix):
    assert collect_sorted_rows(mix.sources, "source", "weight") == [
        (None, 2),
        ("", 5),
        ("Zed", 2),
        ("hot", 1),
        ("élan", 5),
    ]


def test_words_sampled_per_source_are_within_one_block_of_target(usage):
    assert [row[:2] for row in usage] == sort_rows(
        (doc_id, n_words(text)) for doc_id, text, _ in ROWS
    )
    sampled_by_source, targets = Counter(), {}
    for _, doc_words, source_words, target, sampled_words, source in usage:
        epochs = target / (source_words or 1)
        assert (
            int(epochs) * doc_words - BLOCK_SIZE
            < sampled_words
            <= min(3, int(epochs) + 1) * doc_words
        )
        sampled_by_source[source] += sampled_words
        targets[source] = target
    assert sum(targets.values()) == pytest.approx(sum(row[1] for row in usage))
    assert targets[""] == 36
    assert all(
        abs(sampled_by_source[source] - target) <= BLOCK_SIZE
        for source, target in targets.items()
    )


def test_every_quota_is_filled_with_distinct_full_blocks(mix):
    block_sizes = (
        mix.pieces.groupBy("shard", "source", "block").sum("n_words").collect()
    )
    assert {row[3] for row in block_sizes} == {BLOCK_SIZE}
    assert len({(row.source, row.block) for row in block_sizes}) == len(block_sizes)
    assert Counter(row[:2] for row in block_sizes) == {
        row[:2]: row.quota for row in mix.quotas.collect()
    }


def test_mixed_corpus_contains_exactly_the_sampled_words(mix, usage):
    corpus = mix.documents()
    assert corpus.dtypes == mix.docs.dtypes
    actual, expected = Counter(), Counter()
    for doc_id, text in corpus.select("doc_id", "text").collect():
        assert any(
            text in (input_text or "")
            for input_id, input_text, _ in ROWS
            if input_id == doc_id
        )
        actual[doc_id] += n_words(text)
    for row in usage:
        expected[row[0]] += row[4]
    assert actual == expected


def test_sampling_depends_on_seed_but_not_row_order(harsh_spark, usage):
    assert (
        collect_sorted_rows(
            build_mix(harsh_spark, ROWS[::-1], block_words=BLOCK_SIZE).usage()
        )
        == usage
    )
    assert (
        collect_sorted_rows(
            build_mix(harsh_spark, ROWS, block_words=BLOCK_SIZE, seed=1).usage()
        )
        != usage
    )


def test_small_sources_and_small_targets_produce_partial_blocks(spark):
    sizes = {"large": 20_000, "light": 20_000, "small": 100, "tiny": 5}
    docs = make_df(
        spark,
        SCHEMA,
        *(
            (i, generate_text(i, size), name)
            for i, (name, size) in enumerate(sizes.items())
        ),
    )
    weights = make_df(
        spark,
        "source string, weight double",
        *(dict.fromkeys(sizes, 1.0) | {"light": 0.001}).items(),
    )
    mix = mix_sources(docs, weights, block_words=380)
    sampled_by_source = dict(collect_sorted_rows(mix.usage(), "source", "taken"))
    assert sampled_by_source == {
        "large": pytest.approx(39_750, abs=380),
        "light": 40,
        "small": 300,
        "tiny": 15,
    }
    actual = Counter()
    for source, text in mix.documents().select("source", "text").collect():
        actual[source] += n_words(text)
    assert actual == sampled_by_source


@pytest.mark.parametrize("rows", [[], [(1, None, None), (2, " ", "a")]])
def test_empty_or_blank_corpus_samples_no_words(spark, rows):
    assert collect_sorted_rows(build_mix(spark, rows).usage(), "target", "taken") == [
        (0, 0)
    ] * len(rows)
