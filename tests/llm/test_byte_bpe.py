"""Tests that token ids match tiktoken regardless of chunking, and that decoding restores the original bytes."""

from __future__ import annotations

import pytest
import regex
import tiktoken
from hypothesis import given
from hypothesis import strategies as st

from storymart.llm.byte_bpe import SAFE_BOUNDARY, SPLIT_PATTERN, ByteBpe
from storymart.llm.texts import iter_windows
from storymart.llm.vocabulary import read_ranks
from tests.building import make_df, collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_ROWS, documents, sort_rows


@pytest.fixture(scope="module")
def tokenizer(spark) -> ByteBpe:
    return ByteBpe(spark, part_chars=50)


@given(st.text(" \n\t\x1c\x85\xa0'stred1.,!é漢。🙂", max_size=40), st.integers(1, 5))
def test_splitting_at_safe_boundaries_preserves_regex_matches(text, size):
    matches = [
        match
        for chunk in iter_windows(text, size, SAFE_BOUNDARY)
        for match in regex.findall(SPLIT_PATTERN, chunk)
    ]
    assert matches == regex.findall(SPLIT_PATTERN, text)


def test_edge_case_token_ids_match_tiktoken_on_unsplit_text(spark, tokenizer):
    reference_encoding = tiktoken.Encoding(
        "whole", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(), special_tokens={}
    )
    expected_ids = [
        (doc_id, reference_encoding.encode_ordinary(text or ""))
        for doc_id, text in EDGE_CASE_ROWS
    ]
    actual = collect_sorted_rows(
        tokenizer.tokenize(documents(spark, EDGE_CASE_ROWS)),
        "doc_id",
        "token_ids",
        "n_tokens",
        "row",
    )
    assert actual == sort_rows(
        (doc_id, token_ids, len(token_ids), "mine")
        for doc_id, token_ids in expected_ids
    )


def test_round_trips_text_including_whitespace_run_too_long_for_tiktoken(
    spark, tokenizer
):
    tokenized_df = tokenizer.tokenize(
        documents(spark, [*EDGE_CASE_ROWS, (9, " " * 1_200_000 + "end")])
    )
    for text, decoded in tokenized_df.select(
        "text", tokenizer.decode("token_ids")
    ).collect():
        assert decoded == (text or "").encode()


def test_ids_decode_to_raw_bytes(spark, tokenizer):
    ids_df = make_df(spark, "ids array<int>", ([read_ranks()[b"\xf0"]],), (None,))
    assert collect_sorted_rows(ids_df.select(tokenizer.decode("ids"))) == [
        (b"",),
        (b"\xf0",),
    ]


def test_empty_input_returns_no_rows(spark, tokenizer):
    assert tokenizer.tokenize(documents(spark, [])).collect() == []


def test_rejects_vocabulary_missing_single_byte_tokens(tmp_path):
    (tmp_path / "ranks").write_text("YQ== 0\n")
    with pytest.raises(ValueError, match="single bytes"):
        read_ranks(str(tmp_path / "ranks"))
