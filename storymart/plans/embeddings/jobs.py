"""Jobs that build group texts, embed them and maintain the vector index."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, size

from storymart.embeddings import latent, vectors
from storymart.embeddings.encoders import HashingEncoder
from storymart.embeddings.inputs import (
    build_embedding_inputs,
    load_inputs,
    refresh_inputs,
)
from storymart.embeddings.texts import (
    DESCRIPTION,
    FULL,
    FULL_FIELD_LABELS,
    SOLUTION,
    chunk_bodies,
    build_group_texts,
    compute_truncation_stats,
)
from storymart.functions.times import time_literal, utc_now
from storymart.functions.vectors import l2_norm
from storymart.plans import inputs
from storymart.runtime import materialize, new_scratch_path
from storymart.sources.store import Store
from storymart.sources.tables import read_table
from storymart.warehouse.loads import EMBEDDING_INPUTS, load_warehouse
from storymart.warehouse.structure import build_group_members
from storymart.warehouse.tables import STATE_COUNTS, build_group_facts

OWNER_COLUMNS = ("group_id", "project_id", "partner_id")


def full_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine each group's facts, descriptions and trace ids into a single text."""
    texts = build_group_texts(*inputs.build_groups_and_nodes(spark, data_dir), [FULL])
    return texts.select(*FULL_FIELD_LABELS, "body", "embedding_text")


def full_text_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each group's descriptions into ordered chunks of about 2,000 characters, regardless of group size."""
    _, nodes = inputs.build_groups_and_nodes(spark, data_dir)
    return chunk_bodies(nodes)


def solution_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each group's resolution text, with finished tasks first."""
    texts = build_group_texts(
        *inputs.build_groups_and_nodes(spark, data_dir), [SOLUTION]
    )
    return texts.select(
        *OWNER_COLUMNS, *STATE_COUNTS, "max_write_date", "body", "embedding_text"
    )


def description_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each group's intent text from the anchor's description, adding its children's if it is low quality."""
    texts = build_group_texts(
        *inputs.build_groups_and_nodes(spark, data_dir), [DESCRIPTION]
    )
    return texts.select(
        *OWNER_COLUMNS, "max_write_date", "description_source", "embedding_text"
    )


def text_limit_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report truncation of the three text types at limits from 256 to 32,768 characters, to help choose a limit."""
    _, nodes = inputs.build_groups_and_nodes(spark, data_dir)
    return compute_truncation_stats(nodes)


def embedding_input_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load a warehouse, then populate and return its embedding input table."""
    root = inputs.create_loaded_warehouse(spark, data_dir, output)
    load_inputs(spark, root)
    return Store(spark, root).read(EMBEDDING_INPUTS)


def embedding_input_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rebuild the embedding inputs dropped by an incremental load and return all inputs with a `refreshed` flag."""
    root, current_tasks = inputs.prepare_incremental_load(spark, data_dir, output)
    load_inputs(spark, root)
    load_warehouse(current_tasks, inputs.links(spark, data_dir), root, "incremental")
    now = utc_now()
    refresh_inputs(spark, root, now)
    stored_inputs = Store(spark, root).read(EMBEDDING_INPUTS)
    return stored_inputs.select(
        "group_id",
        "embedding_type",
        "project_id",
        "partner_id",
        expr(
            "CAST(get_json_object(meta, '$.max_write_date') AS timestamp_ntz) AS max_write_date"
        ),
        (col("embedded_at") == time_literal(now)).alias("refreshed"),
        "embedding_text",
        "embedded_at",
    )


def vector_index_build(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Encode every embedding text with the offline model and return the stored vectors."""
    texts = build_embedding_inputs(*inputs.build_groups_and_nodes(spark, data_dir))
    stored_vectors = vectors.build_vector_index(
        texts, HashingEncoder(64), output or new_scratch_path(spark, "vectors")
    )
    return stored_vectors.select(
        *vectors.VECTOR_KEY,
        "project_id",
        "partner_id",
        size("embedding").alias("embedding_dim"),
        l2_norm("embedding").alias("l2_norm"),
        "embedding",
    )


def vector_index_sync(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Reconcile the vector store with the groups, keeping up-to-date vectors and listing those to re-embed."""
    groups = build_group_facts(build_group_members(inputs.tasks(spark, data_dir)))
    stored_vectors = read_table(spark, data_dir, "group_vector")
    return vectors.sync_vector_index(
        groups, stored_vectors, output or new_scratch_path(spark, "vectors")
    )


def vector_clusters(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cluster the stored full-text vectors into 16 topics."""
    stored_vectors = read_table(spark, data_dir, "group_vector")
    return vectors.cluster_vectors(
        stored_vectors, output or new_scratch_path(spark, "clusters")
    )


def learned_text_encoder(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train an encoder on all task descriptions, save it and return the encoded descriptions."""
    texts = materialize(
        latent.with_hashed_terms(inputs.tasks(spark, data_dir), "description")
    ).filter("size(terms) > 0")
    model = latent.train(texts)
    latent.save(spark, model, output or new_scratch_path(spark, "text_encoder"))
    return latent.encode(texts, model)
