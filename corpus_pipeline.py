"""Prepare training tokens from raw documents: toxicity filtering, deduplication, source mixing and tokenization.

Each stage takes the session, the previous stage's output, and the input table directory. All stages except the
last preserve the input columns. See the operator docstrings for edge cases; in short, null text is treated as
empty, repeated rows count as duplicates, extra columns pass through, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length, lit

from storymart.llm.byte_bpe import ByteBpe
from storymart.llm.exact_dedup import ExactDedup
from storymart.llm.jobs import SOURCE_WEIGHTS, THRESHOLDS, load_training_labels
from storymart.llm.mixing import assign_cyclic_weights, mix_sources
from storymart.llm.simhash import SimHashDedup
from storymart.llm.toxicity import train_toxicity_classifier
from storymart.runtime import materialize
from storymart.sources.tables import scan_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the toxicity classifier on `labels` and keep the documents that score below the threshold."""
    classifier = train_toxicity_classifier(
        docs, load_training_labels(spark, sf_dir, "toxic")
    )
    return docs.filter(classifier.score("text") < THRESHOLDS["toxic"])


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest in each group."""
    return ExactDedup().drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document per connected component of SimHash matches (4-word shingles, Hamming distance <= 4)."""
    return SimHashDedup(shingle_words=4, max_distance=4).drop_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample and downsample documents to match the source weights. Repeated documents keep their `doc_id`."""
    mixed = mix_sources(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS)).documents()
    return mixed.withColumn("n_chars", length("text").cast("long"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace `text` with `token_ids` and `n_tokens`; `round_trips` flags whether decoding restores the text."""
    tokenizer = ByteBpe(spark)
    original_bytes = coalesce("text", lit("")).cast("binary")
    return (
        tokenizer.tokenize(docs)
        .withColumn("round_trips", tokenizer.decode("token_ids") == original_bytes)
        .drop("text")
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("source_mixing", mix),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to `documents`, writing each one's result as Parquet under `spark.checkpoint.dir`."""
    docs = scan_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), as_table=True)
    return docs
