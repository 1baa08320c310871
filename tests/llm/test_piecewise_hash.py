"""Tests that piecewise hashes match a byte-by-byte reference and that their similarity tracks text overlap."""

from __future__ import annotations

from itertools import pairwise

import pyarrow as pa
import xxhash
from pyspark.sql.functions import lit

from storymart.llm import piecewise_hash as module
from storymart.llm.piecewise_hash import (
    ALPHABET,
    HASH_MULTIPLIER,
    fingerprint_similarity,
    piecewise_hash,
    with_fingerprints,
)
from tests.building import make_df, collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_ROWS, documents, sort_rows, generate_text


def reference_piecewise_hash(text: str | None) -> str:
    data = (text or "").encode()
    register = 0
    hashes = []
    for byte in data[:-1]:
        register = (register << 8 | byte) % 2**56
        mixed = ((register << 8) + 1) * int(HASH_MULTIPLIER) % 2**64
        hashes.append((mixed ^ mixed >> 32) * int(HASH_MULTIPLIER) % 2**64)

    def find_boundaries(block_size: int) -> list[int]:
        threshold = 2**64 // block_size
        end_offsets, previous = {}, None
        for i, value in enumerate(hashes):
            if value < threshold:
                end_offsets.setdefault((previous, value), i + 1)
                previous = value
        return [0, *end_offsets.values(), len(data)] if data else []

    def compute_signature(block_size: int) -> str:
        return "".join(
            ALPHABET[xxhash.xxh32_intdigest(data[start:end]) % 64]
            for start, end in pairwise(find_boundaries(block_size))
        )

    block_size = next(
        3 << level
        for level in range(64)
        if len(find_boundaries(3 << level)) <= 65
        and len(find_boundaries(6 << level)) <= 65
    )
    return f"{block_size}:{compute_signature(block_size)}:{compute_signature(2 * block_size)}"


def test_edge_case_fingerprints_match_reference(spark):
    rows = [*EDGE_CASE_ROWS, (10, generate_text(1, 300)), (11, "over and " * 500)]
    actual = collect_sorted_rows(
        with_fingerprints(documents(spark, rows)), "doc_id", "fingerprint"
    )
    assert actual == sort_rows(
        (doc_id, reference_piecewise_hash(text)) for doc_id, text in rows
    )


def test_rolling_hash_preserves_state_across_windows(monkeypatch):
    monkeypatch.setattr(module, "BYTES_AT_ONCE", 37)
    assert module._compute_fingerprint(
        pa.py_buffer(generate_text(2, 900).encode())
    ) == reference_piecewise_hash(generate_text(2, 900))


def test_similarity_decreases_as_more_text_changes(spark):
    text = generate_text(1, 2000)
    other = generate_text(2, 2000)
    variants = [
        text,
        "An insertion moves nothing. " + text,
        text[:6000] + other[6000:],
        text[:6000],
        other,
    ]
    pairs = make_df(
        spark,
        "i int, a string, b string",
        *((i, text, variant) for i, variant in enumerate(variants)),
    )
    a, b = piecewise_hash("a"), piecewise_hash("b")
    similarities = collect_sorted_rows(
        pairs.select("i", fingerprint_similarity(a, b), fingerprint_similarity(b, a))
    )
    assert all(score_ab == score_ba for _, score_ab, score_ba in similarities)
    identical, shifted, spliced, truncated, unrelated = (row[1] for row in similarities)
    assert (
        identical == 1
        and shifted > 0.9
        and 0.3 < spliced < 0.7
        and 0.3 < truncated < 0.7
        and unrelated < 0.2
    )


def test_repetitive_texts_remain_similar_after_small_edit(spark):
    texts = [f"{generate_text(i, 12)}\n" * 300 for i in range(5)] + [
        generate_text(5, 20) + " over and" * 500
    ]
    edited_pairs = [(text, f"{text[:2000]} edit {text[2000:]}") for text in texts]
    pairs = make_df(spark, "a string, b string", *edited_pairs, *pairwise(texts))
    for a, b, similarity in pairs.select(
        "a", "b", fingerprint_similarity(piecewise_hash("a"), piecewise_hash("b"))
    ).collect():
        assert 0.7 < similarity < 1 if (a, b) in edited_pairs else similarity < 0.3


def test_compares_only_signatures_with_matching_block_size(spark):
    cases = [
        ("3::", "3::", 1),
        ("3:AB:C", "6:CD:E", 0.5),
        ("3:AB:AB", "12:AB:AB", 0),
        ("3:A:A", "3::", 0),
    ]
    pairs = make_df(
        spark, "a string, b string, wanted double", *cases, ("3::", None, None)
    )
    assert all(
        actual == expected
        for actual, expected in pairs.select(
            fingerprint_similarity("a", "b"), "wanted"
        ).collect()
    )


def test_extended_fingerprint_appends_signatures_until_text_length_is_covered(spark):
    docs = with_fingerprints(
        documents(spark, [*EDGE_CASE_ROWS, (10, "over and " * 500)])
    )
    for text, standard, extended in docs.select(
        "text", "fingerprint", piecewise_hash("text", extended=True)
    ).collect():
        block_size, *signatures = extended.split(":")
        assert [block_size, *signatures[:2]] == standard.split(":")
        sufficient_counts = (
            n
            for n in range(2, 64)
            if 64 * int(block_size) * 2 ** (n - 1) >= len((text or "").encode())
        )
        assert len(signatures) == next(sufficient_counts)


def test_extended_fingerprint_detects_overlap_between_repetitive_and_varied_texts(
    spark,
):
    shared = generate_text(1, 60)
    variants = [f"{shared} {generate_text(2, 400)}", generate_text(3, 460)]
    rows = (
        (i, shared + " over and" * 400, variant) for i, variant in enumerate(variants)
    )
    pairs = make_df(spark, "i int, a string, b string", *rows)
    a = piecewise_hash("a", extended=True)
    b = piecewise_hash("b")
    similarities = collect_sorted_rows(
        pairs.select(
            "i",
            fingerprint_similarity(a, b),
            fingerprint_similarity(b, a),
            fingerprint_similarity(piecewise_hash("a"), b),
        )
    )
    assert all(
        score_ab == score_ba and standard_score == 0
        for _, score_ab, score_ba, standard_score in similarities
    )
    related, unrelated = (row[1] for row in similarities)
    assert related > 0.1 > unrelated


def test_appended_signatures_are_compared_at_their_own_block_size(spark):
    cases = [
        ("6:BX:", 0.5),
        ("12:CD:", 1),
        ("24:CD:", 0),
        ("48:EX:", 0.5),
        ("96:EF:", 0),
    ]
    pairs = make_df(spark, "other string, wanted double", *cases)
    similarities = pairs.select(
        fingerprint_similarity(lit("3:A:B:CD::EF"), "other"), "wanted"
    )
    assert all(actual == expected for actual, expected in similarities.collect())


def test_empty_input_returns_no_fingerprints(spark):
    assert with_fingerprints(documents(spark, [])).collect() == []
