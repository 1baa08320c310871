"""Tests that exact dedup matches grouping by normalized text, regardless of chunk size or hash collisions."""

from __future__ import annotations

import re
from collections import defaultdict

import pytest

from storymart.llm.exact_dedup import POLYNOMIALS, ExactDedup
from tests.building import collect_sorted_rows
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    generate_text,
)

ROWS = [
    *EDGE_CASE_ROWS,
    (20, LONG_TEXT.replace(" ", "\n ")),
    (21, LONG_TEXT[:-1] + "?"),
    *((30 + i, "a hot" + " " * (i % 3) + "text") for i in range(60)),
    *(
        (100 + i, f"{'same start ' * 3}{i % 20:02} same middle {i % 4}")
        for i in range(40)
    ),
]


def remove_whitespace(text: str | None) -> bytes:
    return re.sub(rb"\s", b"", (text or "").encode())


def brute_force_dedup(rows: list[tuple]) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text in sorted(
        rows, key=lambda row: (-len(row[1] or ""), row[0] is None, row[0] or 0)
    ):
        groups[remove_whitespace(text)].append(doc_id)
    return sort_rows(
        (doc_id, ids[0], len(ids), i == 0)
        for ids in groups.values()
        for i, doc_id in enumerate(ids)
    )


def test_groups_match_brute_force(any_spark):
    groups = ExactDedup().groups(
        documents(any_spark, ROWS), carry=["chunk", "kept", "a.map"]
    )
    assert collect_sorted_rows(
        groups, "doc_id", "keep_id", "group_size", "kept"
    ) == brute_force_dedup(ROWS)
    assert groups.columns == [
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        "fingerprint",
        "chunk",
        "a.map",
    ]


def test_fingerprint_collisions_do_not_merge_distinct_texts(harsh_spark):
    rows = [row for row in ROWS if len(row[1] or "") < 1000]
    groups = ExactDedup(chunk_bytes=8, polynomials=[(1, 2)]).groups(
        documents(harsh_spark, rows)
    )
    assert collect_sorted_rows(
        groups, "doc_id", "keep_id", "group_size", "kept"
    ) == brute_force_dedup(rows)


@pytest.mark.parametrize("chunk_bytes", [7, 4096])
def test_combined_chunk_hashes_match_full_text_hash(spark, chunk_bytes):
    text = generate_text(1, 200) + " é漢🙂"
    data = remove_whitespace(text)
    hashes = [
        sum(byte * pow(base, i, prime) for i, byte in enumerate(data)) % prime
        for base, prime in POLYNOMIALS
    ]
    groups = ExactDedup(chunk_bytes).groups(documents(spark, [(1, text), (1, text)]))
    assert (
        collect_sorted_rows(groups, "fingerprint")
        == [(":".join(map(str, [len(data), *hashes])),)] * 2
    )


def test_drop_duplicates_keeps_one_unchanged_row_per_group(any_spark):
    docs = documents(any_spark, ROWS)
    deduplicated = ExactDedup().drop_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert collect_sorted_rows(deduplicated, "doc_id", "kept") == [
        (row[0], "mine") for row in brute_force_dedup(ROWS) if row[3]
    ]


def test_empty_input_returns_no_groups(spark):
    assert ExactDedup().groups(documents(spark, [])).collect() == []
