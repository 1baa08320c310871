"""Language identification using unigram models over the subword pieces of a fixed public vocabulary.

Each language has its own probability for every piece. A word's probability is the sum over all its segmentations,
computed with the forward algorithm, and a text's is the product over its words. The probabilities are learned by
expectation maximization (EM, as in Kudo, 2018) on the word counts of all labelled texts; the vocabulary is not updated.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    arrow_udf,
    coalesce,
    col,
    explode,
    lit,
    lower,
    regexp_extract_all,
)

from storymart.llm.lattice import build_trie, iter_lattices
from storymart.llm.vocabulary import read_ranks
from storymart.runtime import materialize

cloudpickle.register_pickle_by_value(sys.modules[__name__])

UNDETERMINED_LANGUAGE = "und"

# Longer runs of letters are split into several words to bound the lattice length.
WORD_PATTERN = r"\p{L}[\p{L}\p{M}]{0,63}"

# Limits the size of the broadcast model, which takes four bytes per language and piece.
MAX_LANGUAGES = 512

# Smoothing weights for the language's own distribution, the mean over all languages and the uniform distribution.
OWN, POOLED, UNIFORM = 0.99, 0.009, 0.001

# Fixed-point scale for expected counts. Summing them as integers makes the result independent of task order.
COUNT_PARTS = 1 << 14

CELLS_PER_BATCH = 1 << 19
WORD_SCORES_PER_BATCH = 1 << 23


def extract_words(text: Column | str) -> Column:
    """Extract the lowercased words (runs of letters) from a text."""
    return regexp_extract_all(lower(coalesce(text, lit(""))), lit(WORD_PATTERN), 0)


@dataclass(frozen=True)
class LanguageIdentifier:
    """Fitted unigram models, one for each of `languages`."""

    languages: list[str]
    log_priors: np.ndarray
    trie: Broadcast
    piece_logs: Broadcast  # log probabilities with shape (n_pieces, n_languages)

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add the most likely language of each row's full `text` as `lang_pred`, and its posterior as `score`.

        Texts that are null or have no letters get `und` and 0, as do all texts if the model has no languages.
        Ties go to the language that sorts first. Duplicate rows are preserved, existing columns with the output
        names are overwritten, and empty input returns no rows.
        """

        @arrow_udf("lang_pred string, score double")
        def predict_languages(texts: pa.Array) -> pa.Array:
            lang_ids = np.full(len(texts), -1)
            scores = np.zeros(len(texts))
            non_empty = np.flatnonzero(texts.value_lengths().to_numpy())
            if self.languages:
                log_probs = self._log_likelihoods(texts)[non_empty] + self.log_priors
                lang_ids[non_empty] = log_probs.argmax(axis=1)
                scores[non_empty] = 1 / np.exp(
                    log_probs - log_probs.max(axis=1, keepdims=True)
                ).sum(axis=1)
            labels = pa.array(
                np.array([*self.languages, UNDETERMINED_LANGUAGE], object)[lang_ids],
                pa.string(),
            )
            return pa.StructArray.from_arrays(
                [labels, scores.round(6)], ["lang_pred", "score"]
            )

        predicted = docs.withColumn(
            "lang_pred", predict_languages(extract_words("text"))
        )
        return predicted.withColumns(
            {name: col("lang_pred")[name] for name in ("lang_pred", "score")}
        )

    def _log_likelihoods(self, texts: pa.ListArray) -> np.ndarray:
        """Return log-likelihoods with shape (n_texts, n_languages). Each distinct word is scored once per batch."""
        n_languages = len(self.languages)
        totals = np.zeros((n_languages, len(texts)))
        words = texts.flatten()
        ends = np.cumsum(texts.value_lengths().to_numpy())
        for start in range(
            0, len(words), batch_size := WORD_SCORES_PER_BATCH // n_languages
        ):
            encoded = words[start : start + batch_size].dictionary_encode()
            word_scores = np.empty((n_languages, len(encoded.dictionary)), np.float32)
            for chunk, lattice in iter_lattices(
                self.trie.value,
                encoded.dictionary,
                CELLS_PER_BATCH // max(n_languages, 4),
            ):
                word_scores[:, chunk] = lattice.log_probabilities(
                    self.piece_logs.value.take(lattice.piece, axis=0)
                ).T
            text_ids = np.repeat(
                np.arange(len(texts)),
                np.diff(ends.clip(start, start + batch_size), prepend=start),
            )
            for total, log_probs in zip(totals, word_scores):
                total += np.bincount(
                    text_ids, log_probs[encoded.indices.to_numpy()], len(texts)
                )
        return totals.T


def train_language_identifier(
    docs: DataFrame, rank_file: str | None = None, n_passes: int = 3
) -> LanguageIdentifier:
    """Train on the `text` of all rows with a non-null `lang`, using the vocabulary in `rank_file` (see `read_ranks`).

    The texts are scanned once; each of the `n_passes` EM iterations reads only the word counts. Duplicate rows all
    count. Languages whose texts have no letters are skipped, and exceeding `MAX_LANGUAGES` raises a ValueError.
    """
    sc = docs.sparkSession.sparkContext
    labelled = docs.filter("lang IS NOT NULL")
    words = (
        labelled.select("lang", explode(extract_words("text")).alias("word"))
        .groupBy("lang", "word")
        .count()
    )
    words = materialize(words, as_table=True)

    doc_counts = (
        labelled.groupBy("lang").count().join(words.select("lang").distinct(), "lang")
    )
    doc_counts = dict(doc_counts.orderBy("lang").limit(MAX_LANGUAGES + 1).collect())
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    languages = list(doc_counts)
    n_texts = np.array(list(doc_counts.values()))

    pieces = list(read_ranks(rank_file))
    shape = (len(pieces), len(languages))
    trie = sc.broadcast(build_trie(pieces))
    piece_log_probs = sc.broadcast(np.full(shape, -np.log(len(pieces)), np.float32))
    for _ in range(n_passes if languages else 0):
        counts = _compute_expected_counts(
            words, languages, trie, piece_log_probs, shape
        )
        piece_probs = counts / counts.sum(axis=0)
        smoothed = (
            OWN * piece_probs
            + POOLED * piece_probs.mean(axis=1, keepdims=True)
            + UNIFORM / len(pieces)
        )
        piece_log_probs = sc.broadcast(np.log(smoothed).astype(np.float32))
    return LanguageIdentifier(
        languages, np.log(n_texts / n_texts.sum()), trie, piece_log_probs
    )


def _compute_expected_counts(
    words: DataFrame,
    languages: list[str],
    trie: Broadcast,
    piece_log_probs: Broadcast,
    shape: tuple[int, int],
) -> np.ndarray:
    """Compute the expected count of each (piece, language) pair (E-step). Each task emits one partial sum per pair."""

    def aggregate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        log_probs = piece_log_probs.value.ravel()
        totals = np.zeros(len(log_probs), np.int64)
        for batch in batches:
            lang_ids = batch["language"].to_numpy()
            word_counts = batch["count"].to_numpy()
            for chunk, lattice in iter_lattices(
                trie.value, batch["word"], CELLS_PER_BATCH // 4
            ):
                flat_indices = (
                    lattice.piece * len(languages) + lang_ids[chunk][lattice.word]
                )
                scaled_probs = np.rint(
                    lattice.arc_posteriors(log_probs[flat_indices].astype(np.float64))
                    * COUNT_PARTS
                )
                np.add.at(
                    totals,
                    flat_indices,
                    scaled_probs.astype(np.int64) * word_counts[chunk][lattice.word],
                )
        flat_indices = np.flatnonzero(totals)
        yield pa.record_batch(
            [flat_indices, totals[flat_indices]], names=["cell", "parts"]
        )

    df = words.select(
        (array_position(lit(languages), col("lang")) - 1).alias("language"),
        "word",
        "count",
    )
    summed = (
        df.mapInArrow(aggregate_partition, "cell long, parts long")
        .groupBy("cell")
        .agg(F.sum("parts"))
        .toArrow()
    )
    counts = np.zeros(shape)
    counts.flat[summed[0].to_numpy()] = summed[1].to_numpy() / COUNT_PARTS
    return counts
