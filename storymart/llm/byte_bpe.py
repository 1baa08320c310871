"""Byte-level BPE encoding and decoding with tiktoken, as column expressions. Neither needs a shuffle."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, size

from storymart.llm.texts import iter_windows
from storymart.runtime import configure_arrow_batch_size
from storymart.llm.vocabulary import read_ranks
from storymart.operators.ranking import require_positive

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Pre-tokenization pattern of the public 50k byte-level vocabularies. Merges never cross match boundaries.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Positions where a match always ends, regardless of what follows: at the start of whitespace, and between a letter
# or digit and punctuation. SPLIT_PATTERN has no lookbehind, so splitting a text here does not change its tokens.
SAFE_BOUNDARY = regex.compile(r"(?<=\S)(?=[\x20\x09-\x0D])|(?<=[\p{L}\p{N}])(?=\p{P})")

WHOLE_INPUT = r"[\s\S]+"


class ByteBpe:
    """Byte-level BPE tokenizer loaded from a local rank file (see `read_ranks`), without special tokens.

    Long texts are split at safe boundaries into parts of about `part_chars`, which does not affect the tokens.
    """

    def __init__(
        self,
        spark: SparkSession,
        rank_file: str | None = None,
        part_chars: int = 1 << 15,
    ):
        require_positive(part_chars=part_chars)
        configure_arrow_batch_size(spark)
        self._part_chars = part_chars
        vocabulary = {"mergeable_ranks": read_ranks(rank_file), "special_tokens": {}}
        self._of_texts = spark.sparkContext.broadcast(
            tiktoken.Encoding("texts", pat_str=SPLIT_PATTERN, **vocabulary)
        )
        self._of_matches = spark.sparkContext.broadcast(
            tiktoken.Encoding("matches", pat_str=WHOLE_INPUT, **vocabulary)
        )

    def encode(self, text: Column | str) -> Column:
        """Encode the full text as an `array<int>` of token IDs. Null and empty texts return an empty array.

        Strings such as `<|endoftext|>` are encoded as ordinary text.
        """
        text_encoding = self._of_texts
        pretoken_encoding = self._of_matches
        part_chars = self._part_chars

        def encode_parts(text: str) -> Iterator[list[int]]:
            for part in iter_windows(text, part_chars, SAFE_BOUNDARY):
                if len(part) <= 2 * part_chars:
                    yield text_encoding.value.encode_ordinary(part)
                else:
                    # Pre-tokenize here: a very long run with no safe boundary would overflow tiktoken's regex stack.
                    yield from map(
                        pretoken_encoding.value.encode_ordinary,
                        regex.findall(SPLIT_PATTERN, part),
                    )

        @arrow_udf("array<int>")
        def bpe_encode(texts: pa.Array) -> pa.Array:
            encoded_texts = (encode_parts(text.as_py() or "") for text in texts)
            ids = [
                np.concatenate([np.array(part, np.int32) for part in parts])
                for parts in encoded_texts
            ]
            return pa.array(ids, pa.list_(pa.int32()))

        # Mark the UDF nondeterministic so the optimizer does not inline it and re-encode the text at every use.
        return bpe_encode.asNondeterministic()(text)

    def decode(self, token_ids: Column | str) -> Column:
        """Decode token IDs to raw bytes, which may end mid-character. Null input returns empty bytes.

        An out-of-vocabulary ID raises an error.
        """
        text_encoding = self._of_texts

        @arrow_udf("binary")
        def bpe_decode(id_lists: pa.Array) -> pa.Array:
            ids = (
                row.values.to_numpy().tolist() if row.is_valid else []
                for row in id_lists
            )
            return pa.array(
                map(text_encoding.value.decode_bytes, ids),
                pa.binary(),
                size=len(id_lists),
            )

        return bpe_decode(token_ids)

    def tokenize(self, docs: DataFrame) -> DataFrame:
        """Add or overwrite the `token_ids` and `n_tokens` columns, keeping all rows of `docs`, including duplicates.

        Only `text` is read, so nulls in other columns pass through. Empty input returns no rows.
        """
        encoded = docs.withColumn("token_ids", self.encode("text"))
        return encoded.withColumn("n_tokens", size("token_ids").cast("long"))
