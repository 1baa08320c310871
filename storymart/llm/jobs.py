"""Predefined jobs. Each takes a SparkSession and a directory with `documents`, `labels` and `pages` as Parquet."""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    col,
    concat_ws,
    expr,
    sha2,
    size,
    transform,
)

from storymart.llm.byte_bpe import ByteBpe
from storymart.llm.exact_dedup import ExactDedup, normalized_text
from storymart.llm.html_extraction import extract_main_text
from storymart.llm.identifiers import DETECTORS
from storymart.llm.language import train_language_identifier
from storymart.llm.mixing import assign_cyclic_weights, mix_sources
from storymart.llm.quality import train_quality_classifier
from storymart.llm.sanitization import TERM_KIND, Sanitizer
from storymart.llm.simhash import SimHashDedup
from storymart.llm.toxicity import train_toxicity_classifier
from storymart.llm.training import in_fold
from storymart.sources.tables import scan_table

SOURCE_WEIGHTS = (5, 2, 1)

# The fold held out of each model's training data for evaluation, as (fold index, number of folds).
HOLDOUT_FOLDS = {"quality": (2, 4), "toxic": (0, 5), "lang": (2, 4)}
THRESHOLDS = {"quality": 0.7, "toxic": 0.5}

# DuckDB reference query for `exact_duplicates`. The tests compare the two results.
EXACT_DUPLICATES_SQL = r"""
SELECT doc_id, first_value(doc_id) OVER best AS keep_id, count(*) OVER (PARTITION BY squeezed) AS group_size,
       row_number() OVER best = 1 AS kept, sha256(squeezed) AS text_sha256
FROM (SELECT *, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS squeezed FROM documents)
WINDOW best AS (PARTITION BY squeezed ORDER BY length(coalesce(text, '')) DESC, doc_id NULLS LAST)
"""


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of words sampled per document for a corpus-sized mix with source weights 5, 2, 1, ..."""
    docs = scan_table(spark, sf_dir, "documents")
    return mix_sources(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS)).usage()


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's duplicate group, the id of the retained copy, and the SHA-256 of its normalized text."""
    docs = scan_table(spark, sf_dir, "documents").withColumn(
        "text_sha256", sha2(normalized_text(), 256)
    )
    groups = ExactDedup().groups(docs, carry=["text_sha256"])
    return groups.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash in hexadecimal and the smallest id in its near-duplicate group."""
    groups = SimHashDedup().groups(scan_table(spark, sf_dir, "documents"))
    return groups.withColumn(
        "fingerprint", expr("lower(lpad(hex(fingerprint), 16, '0'))")
    )


def token_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded bytes."""
    tokenizer = ByteBpe(spark)
    return tokenizer.tokenize(scan_table(spark, sf_dir, "documents")).select(
        "doc_id",
        "n_tokens",
        _ids_sha256("token_ids").alias("ids_sha256"),
        sha2(tokenizer.decode("token_ids"), 256).alias("decoded_sha256"),
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train on `labels.quality` and return each document's quality probability and prediction at threshold 0.7."""
    docs = scan_table(spark, sf_dir, "documents")
    classifier = train_quality_classifier(
        docs, load_training_labels(spark, sf_dir, "quality")
    )
    return _predict_with_threshold(docs, classifier.score("text"), "quality")


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train on `labels.toxic` and return each document's toxicity probability and prediction at threshold 0.5."""
    docs = scan_table(spark, sf_dir, "documents")
    classifier = train_toxicity_classifier(
        docs, load_training_labels(spark, sf_dir, "toxic")
    )
    return _predict_with_threshold(docs, classifier.score("text"), "toxic")


def language_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train on the `lang` column and return each document's predicted language and its probability."""
    docs = scan_table(spark, sf_dir, "documents").withColumn(
        "held_out", in_fold(*HOLDOUT_FOLDS["lang"])
    )
    identifier = train_language_identifier(docs.filter("NOT held_out"))
    return identifier.predict(docs).select("doc_id", "held_out", "lang_pred", "score")


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's PII counts by kind, the SHA-256 of those spans, and all spans as `kind:start:end`."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter("spans", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    sanitized = Sanitizer().sanitize(
        scan_table(spark, sf_dir, "documents").select("doc_id", "text")
    )
    return sanitized.select(
        "doc_id",
        *(count_spans(detector.kind) for detector in DETECTORS),
        sha2(
            format_spans(F.filter("spans", lambda span: span["kind"] != TERM_KIND)), 256
        ).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each web page's article as plain text, with its length."""
    return extract_main_text(scan_table(spark, sf_dir, "pages")).drop("path")


def load_training_labels(spark: SparkSession, sf_dir: str, label_col: str) -> DataFrame:
    """Load one column of `labels` as `doc_id` and `label`, excluding the holdout fold."""
    labels = scan_table(spark, sf_dir, "labels").filter(
        ~in_fold(*HOLDOUT_FOLDS[label_col])
    )
    return labels.select("doc_id", col(label_col).alias("label"))


def _predict_with_threshold(
    docs: DataFrame, score: Column, label_col: str
) -> DataFrame:
    scored = docs.select(
        "doc_id",
        in_fold(*HOLDOUT_FOLDS[label_col]).alias("held_out"),
        score.alias("score"),
    )
    return scored.withColumn(
        "predicted", (col("score") >= THRESHOLDS[label_col]).cast("int")
    )


def _ids_sha256(token_ids_col: str) -> Column:
    """Return the SHA-256 digest of the token ids encoded as little-endian unsigned 32-bit integers."""

    @arrow_udf("string")
    def hash_token_ids(id_lists: pa.Array) -> pa.Array:
        digests = [
            hashlib.sha256(ids.values.to_numpy().astype("<u4")).hexdigest()
            for ids in id_lists
        ]
        return pa.array(digests, pa.string())

    return hash_token_ids(token_ids_col)
