"""Build the vector index, sync it with the warehouse and cluster its vectors."""

from __future__ import annotations

import math
from collections.abc import Iterator

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, size

from storymart.embeddings.encoders import Encoder, embed_text, get_model_name
from storymart.embeddings.texts import EMBEDDING_TYPES, FULL
from storymart.operators.cells import SEED, unit_features
from storymart.runtime import (
    run_concurrently,
    is_plain_scan,
    create_local_df,
    materialize,
    materialize_with_metrics,
    new_scratch_path,
)
from storymart.sources.partitions import (
    IDS_PER_PARTITION,
    id_range_partition_sql,
    estimate_id_spacing,
)
from storymart.sources.store import Store

VECTORS = "vectors"
WORK_LIST = "work_list"
CENTRES = "cluster_centres"
CLUSTERS = "cluster_members"

VECTOR_KEY = ["group_id", "embedding_type"]
CENTRE_SCHEMA = "cluster_no int, centre array<double>"

# An interrupted job loses at most one batch of model calls.
TEXTS_PER_BATCH = 100_000
MIN_TEXTS_PER_TASK = 256


class ModelMismatchError(ValueError):
    """Raised when an index would mix incompatible vectors from different models."""


def build_vector_index(
    inputs: DataFrame,
    encoder: Encoder,
    root: str,
    texts_per_instalment: int = TEXTS_PER_BATCH,
    reencode: bool = False,
) -> DataFrame:
    """Encode the embedding inputs that have text but no vector under `root`, and return all stored vectors.

    Results are published in batches, so an interrupted job resumes where it left off. Each vector keeps its
    input's `embedded_at`, the as-of timestamp of the group data. The index records its model name and
    dimension and rejects other models, unless `reencode` is set to rebuild it with the new model.
    """
    store = Store(inputs.sparkSession, root)
    if (
        VECTORS in store
        and reencode
        and store.notes.get("model") != get_model_name(encoder)
    ):
        store.clear(VECTORS, store.read(VECTORS).schema, store.partitioning(VECTORS))
        store.notes.update(model=get_model_name(encoder), dim=None)
    pending = select_texts_to_encode(inputs)
    if VECTORS in store:
        _require_model(store, encoder)
        pending = pending.join(store.read(VECTORS), VECTOR_KEY, "left_anti")
    if is_plain_scan(inputs) and VECTORS not in store:
        ids, metrics = materialize_with_metrics(pending.select("group_id"))
    else:
        pending, metrics = materialize_with_metrics(pending, as_table=True)
        ids = pending
    id_spacing = estimate_id_spacing(ids, "group_id")
    if VECTORS not in store:
        template_df = pending.selectExpr(
            "* EXCEPT (embedding_text)", "CAST(NULL AS array<double>) AS embedding"
        )
        store.clear(
            VECTORS, template_df.schema, id_range_partition_sql("group_id", id_spacing)
        )
        store.notes.update(model=get_model_name(encoder), dim=None)

    batch_size = min(metrics["n_rows"], texts_per_instalment)
    batches = [pending]
    if batch_size < metrics["n_rows"]:
        batches = _iter_batches(
            pending,
            id_range_partition_sql("group_id", id_spacing, batch_size),
            math.ceil(metrics["n_rows"] / batch_size),
        )
    for batch in batches:
        encoded = encode_for_store(store, batch, batch_size, encoder)
        store.append(
            VECTORS, encoded, n_partitions=1 + math.ceil(batch_size / IDS_PER_PARTITION)
        )
        store.publish()
    return store.read(VECTORS)


def select_texts_to_encode(inputs: DataFrame) -> DataFrame:
    """Select the non-empty input texts and the columns stored alongside each vector."""
    columns = (*VECTOR_KEY, "project_id", "partner_id", "embedded_at", "embedding_text")
    return inputs.filter("embedding_text != ''").select(*columns)


def encode_for_store(
    store: Store, texts: DataFrame, n_texts: int, encoder: Encoder
) -> DataFrame:
    """Encode the output of `select_texts_to_encode` as rows for the store's index.

    `encoder` must match the index's model. `n_texts` is an approximate row count used to set parallelism.
    """
    _require_model(store, encoder)
    embedding = embed_text("embedding_text", encoder).cast(
        dict(store.read(VECTORS, []).dtypes)["embedding"]
    )
    n_tasks = min(
        1 + n_texts // MIN_TEXTS_PER_TASK, store.spark.sparkContext.defaultParallelism
    )
    # Texts within a group overlap heavily, so they compress well in the same shuffle partition.
    encoded = (
        texts.repartition(n_tasks, "group_id")
        .withColumn("embedding", embedding)
        .drop("embedding_text")
    )
    encoded, metrics = materialize_with_metrics(
        encoded, sizes="collect_set(size(embedding))"
    )
    dims = {*metrics["sizes"], store.notes.get("dim")} - {None}
    if len(dims) > 1:
        raise ModelMismatchError(
            f"The vectors of '{get_model_name(encoder)}' would have the sizes {sorted(dims)}"
        )
    store.notes["dim"] = next(iter(dims), None)
    return encoded


def _require_model(store: Store, encoder: Encoder) -> None:
    if store.notes.get("model") != get_model_name(encoder):
        raise ModelMismatchError(
            f"{store.root} holds vectors of '{store.notes.get('model')}', not '{get_model_name(encoder)}'"
        )


def _iter_batches(
    df: DataFrame, partitioning: str, n_partitions: int
) -> Iterator[DataFrame]:
    """Stage `df` once and iterate over its partitions, so that each batch scans only its own rows."""
    scratch = Store(df.sparkSession, new_scratch_path(df.sparkSession, "pending"))
    staged = scratch.replace(WORK_LIST, df, partitioning, n_partitions)
    return (
        scratch.read(WORK_LIST, [partition])
        for partition in sorted(scratch.partitions_of(WORK_LIST, staged))
    )


def get_vector_status(groups: DataFrame, vectors: DataFrame) -> DataFrame:
    """Classify each expected or stored vector as 'fresh', 'stale' (group modified since), 'missing' or 'orphan'."""
    expected = groups.selectExpr(
        "group_id",
        f"explode(array{EMBEDDING_TYPES}) AS embedding_type",
        "max_write_date",
        "true AS is_expected",
    )
    stored = vectors.selectExpr(*VECTOR_KEY, "embedded_at", "true AS is_stored")
    return expected.join(stored, VECTOR_KEY, "full").selectExpr(
        *VECTOR_KEY,
        """CASE WHEN is_stored IS NULL THEN 'missing' WHEN is_expected IS NULL THEN 'orphan'
                WHEN max_write_date > embedded_at THEN 'stale' ELSE 'fresh' END AS status""",
        "max_write_date",
        "embedded_at",
    )


def sync_vector_index(
    groups: DataFrame, vectors: DataFrame, root: str, model: str | None = None
) -> DataFrame:
    """Store only the fresh vectors and the keys to re-encode under `root`, and return each vector's status.

    Running `build_vector_index` on the same root then encodes only that work list. If `vectors` come from
    another source, specify their `model`; otherwise the index cannot be appended to.
    """
    store = Store(groups.sparkSession, root)
    status = materialize(get_vector_status(groups, vectors))
    fresh = vectors.join(status.filter("status = 'fresh'"), VECTOR_KEY, "left_semi")
    pending = status.filter("status IN ('missing', 'stale')").select(
        *VECTOR_KEY, "status"
    )
    stored, _ = run_concurrently(
        store.spark,
        lambda: store.replace(
            VECTORS,
            fresh,
            id_range_partition_sql("group_id", estimate_id_spacing(status, "group_id")),
        ),
        lambda: store.replace(WORK_LIST, pending),
    )
    (dim,) = stored.select(size("embedding")).first() or [None]
    store.notes.update(model=model or store.notes.get("model"), dim=dim)
    store.publish()
    return status


def cluster_vectors(
    vectors: DataFrame, root: str, n_clusters: int = 16, embedding_type: str = FULL
) -> DataFrame:
    """Fit up to `n_clusters` k-means clusters on the unit vectors, and store the centroids and assignments.

    Returns each group's `cluster_no`, its `centre` and the `sq_distance` to it. Zero vectors cannot be
    normalized and are excluded.
    """
    spark = vectors.sparkSession
    store = Store(spark, root)
    filtered = vectors.filter(col("embedding_type") == embedding_type)
    unit_vectors = unit_features(filtered.selectExpr("group_id", "embedding AS vector"))
    if unit_vectors.isEmpty():
        store.clear(CENTRES, CENTRE_SCHEMA)
        store.clear(CLUSTERS, "group_id bigint, cluster_no int, sq_distance double")
    else:
        model = KMeans(
            k=n_clusters, seed=SEED, tol=0.01, predictionCol="cluster_no"
        ).fit(unit_vectors)
        centre_rows = [
            {"cluster_no": i, "centre": centre.tolist()}
            for i, centre in enumerate(model.clusterCenters())
        ]
        centres = create_local_df(spark, centre_rows, CENTRE_SCHEMA)
        assignments = (
            model.transform(unit_vectors)
            .withColumn("unit", vector_to_array(col("features")))
            .join(broadcast(centres), "cluster_no")
            .selectExpr(
                "group_id",
                "cluster_no",
                "aggregate(zip_with(unit, centre, (x, y) -> x - y), 0D, (total, d) -> total + d * d) AS sq_distance",
            )
        )
        run_concurrently(
            spark,
            lambda: store.replace(CENTRES, centres.coalesce(1)),
            lambda: store.replace(CLUSTERS, assignments),
        )
    store.publish()
    clustered = store.read(CLUSTERS).join(store.read(CENTRES), "cluster_no")
    return clustered.select("group_id", "cluster_no", "centre", "sq_distance")
