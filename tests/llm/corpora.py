"""Small synthetic corpora. Every text, name, address and number in these tests is fictitious."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from tests.building import make_df

SYLLABLES = "ka lo mi ren sa tu vel wo zi pa dor fen".split()

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = """
    row row_key kept keep_id fingerprint score lang_pred spans entities size start block chunk offset label draw count
    word term n_rows token_ids path host weight replacements _salt""".split()


def generate_text(seed: int, n_words: int, syllables: list[str] = SYLLABLES) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    )


LONG_TEXT = generate_text(0, 120_000)

EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c"),
    (4, "x"),
    (5, "Twice the same row"),
    (5, "Twice the same row"),
    (6, "one id"),
    (6, "but two texts"),
    (None, "a row without an id"),
    (None, "x"),
    (
        -7,
        "\ufeffİstanbul ÄÖ ß 漢字、かな 🙂🙂 no\xa0break \x00 \x1c it's <|endoftext|>",
    ),
    (1 << 62, LONG_TEXT),
    (8, "z" * 300_000),
]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame of `doc_id` and `text`, plus extra columns whose names collide with those the operators use."""
    return with_conflicting_columns(make_df(spark, "doc_id bigint, text string", *rows))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    dotted_map_col = create_map(lit("a"), lit(1)).alias("a.map")
    return df.select(
        "*", *(lit("mine").alias(name) for name in CONFLICTING_COLUMNS), dotted_map_col
    )


def make_labelled_docs(
    spark: SparkSession, examples: Iterable[tuple[str, int]]
) -> tuple[DataFrame, DataFrame]:
    """Build the document and label DataFrames, with `doc_id` starting at 100."""
    indexed_examples = list(enumerate(examples, 100))
    labels_df = make_df(
        spark,
        "doc_id bigint, label int",
        *((i, label) for i, (_, label) in indexed_examples),
    )
    return documents(spark, ((i, text) for i, (text, _) in indexed_examples)), labels_df


def score_texts(
    spark: SparkSession, classifier, texts: Iterable[str | None]
) -> list[float]:
    scored_rows = (
        documents(spark, enumerate(texts))
        .select("doc_id", classifier.score("text"))
        .collect()
    )
    return [score for _, score in sorted(scored_rows)]


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
