"""The warehouse's embedding-input table: three texts per group, each with its metadata."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, struct, to_json, when

from storymart.embeddings.texts import (
    DESCRIPTION,
    EMBEDDING_TYPES,
    FULL,
    MIN_ANCHOR_CHARS,
    SOLUTION,
    build_group_texts,
)
from storymart.functions.sql import exprs
from storymart.functions.times import JSON_OPTIONS, time_literal, utc_now
from storymart.inspection.constraints import (
    Check,
    ForeignKey,
    NotNull,
    Unique,
    enforce_constraints,
)
from storymart.operators.joins import IdSet, prepare_lookup_table
from storymart.sources.store import Store
from storymart.warehouse.loads import EMBEDDING_INPUTS, GROUPS, NODES

# Fields of `meta`: the common fields, followed by those specific to each embedding type.
COMMON_META_FIELDS = (
    "group_id",
    "project_id",
    "partner_id",
    "max_write_date",
    "embedded_at",
)
META_FIELDS_BY_TYPE = {
    FULL: ("root_id", "node_count", "max_depth", "min_create_date"),
    SOLUTION: ("done_nodes", "in_progress_nodes", "canceled_nodes"),
    DESCRIPTION: (
        "group_id AS anchor_task_id",
        "group_id AS anchor_hu_id",
        "description_source",
    ),
}

_REQUIRED_COLUMNS = (
    "group_id",
    "embedding_type",
    "embedding_text",
    "embedded_at",
    "meta",
    "created_at",
    "updated_at",
)
INPUT_CONSTRAINTS = (
    Unique(EMBEDDING_INPUTS, ("group_id", "embedding_type")),
    ForeignKey(EMBEDDING_INPUTS, ("group_id",), GROUPS, ("group_id",)),
    Check(EMBEDDING_INPUTS, f"embedding_type IN {EMBEDDING_TYPES}"),
    *(NotNull(EMBEDDING_INPUTS, name) for name in _REQUIRED_COLUMNS),
)


def build_embedding_inputs(
    groups: DataFrame,
    nodes: DataFrame,
    now: datetime | None = None,
    min_anchor_chars: int = MIN_ANCHOR_CHARS,
) -> DataFrame:
    """Build three rows per group, one per embedding type, timestamped with `now`."""
    texts = build_group_texts(groups, nodes, min_anchor_chars=min_anchor_chars)
    meta_exprs = (
        when(
            col("embedding_type") == name,
            to_json(struct(*exprs(*COMMON_META_FIELDS, *type_fields)), JSON_OPTIONS),
        )
        for name, type_fields in META_FIELDS_BY_TYPE.items()
    )
    timestamped = texts.withColumn("embedded_at", time_literal(now or utc_now()))
    return timestamped.withColumn("meta", coalesce(*meta_exprs)).selectExpr(
        "group_id",
        "embedding_type",
        "embedding_text",
        "project_id",
        "partner_id",
        "embedded_at",
        "meta",
        "embedded_at AS created_at",
        "embedded_at AS updated_at",
    )


def load_inputs(
    spark: SparkSession, root: str, now: datetime | None = None, **options
) -> None:
    """Rebuild and overwrite the embedding inputs for all groups in the warehouse at `root`."""
    store = Store(spark, root)
    inputs = build_embedding_inputs(
        store.read(GROUPS), store.read(NODES), now, **options
    )
    written = store.replace(
        EMBEDDING_INPUTS, inputs, store.partitioning(GROUPS), store.n_partitions(GROUPS)
    )
    _validate_and_publish(store, written, store.read(GROUPS))


def refresh_inputs(
    spark: SparkSession, root: str, now: datetime | None = None, **options
) -> int:
    """Append inputs for groups that have none, e.g. after an incremental load. Return the number of such groups."""
    store = Store(spark, root)
    existing_ids = store.read(EMBEDDING_INPUTS).select("group_id")
    missing_ids = (
        store.read(GROUPS)
        .select("group_id")
        .join(existing_ids, "group_id", "left_anti")
    )
    missing_lookup, metrics = prepare_lookup_table(
        missing_ids, partitions=f"collect_set({store.partitioning(GROUPS)})"
    )
    if metrics["n_rows"]:
        pruned_tables = (
            store.read(table, metrics["partitions"]) for table in (GROUPS, NODES)
        )
        id_filter = IdSet.of(missing_lookup, "group_id")
        groups, nodes = (id_filter.keep(df, "group_id") for df in pruned_tables)
        new_inputs = build_embedding_inputs(groups, nodes, now, **options)
        # These groups had no inputs, so duplicate keys can only occur within the appended rows.
        appended = store.append(
            EMBEDDING_INPUTS, new_inputs, n_partitions=len(metrics["partitions"])
        )
        _validate_and_publish(store, appended, groups)
    return metrics["n_rows"]


def _validate_and_publish(
    store: Store, new_inputs: DataFrame, groups: DataFrame
) -> None:
    enforce_constraints(
        {EMBEDDING_INPUTS: new_inputs, GROUPS: groups}, INPUT_CONSTRAINTS
    )
    store.publish()
