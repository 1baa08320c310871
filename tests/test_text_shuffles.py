"""Check that group texts are not reshuffled after they are built, using hash digests as synthetic text."""

from __future__ import annotations

from storymart.embeddings.texts import DESCRIPTION, build_group_texts
from tests.test_shuffled_bytes import measure_shuffle_write_bytes


def test_group_descriptions_are_shuffled_once(spark):
    text_expr = "array_join(transform(sequence(1, 20), n -> sha2(string(id * 20 + n), 512)), '')"
    hierarchy_exprs = (
        "id AS node_id",
        "id AS group_id",
        "bigint(NULL) AS parent_id",
        "0 AS depth",
        "id AS create_date",
    )
    # Include one oversized group, since large tables always contain some.
    raw_description_expr = "if(id = 0, repeat('x', 5000000), '') AS description_raw"
    nodes_df = spark.range(500).selectExpr(
        *hierarchy_exprs,
        "'open' AS state",
        raw_description_expr,
        f"{text_expr} AS description_clean",
    )
    texts_df = build_group_texts(
        nodes_df.select("group_id"), nodes_df, [DESCRIPTION]
    ).select("group_id", "embedding_text")
    actual_rows = []
    assert (
        measure_shuffle_write_bytes(
            spark, lambda: actual_rows.extend(texts_df.collect())
        )
        < 1.5 * 500 * 20 * 128
    )
    assert dict(actual_rows) == dict(
        nodes_df.select("group_id", "description_clean").collect()
    )
