"""Jobs that match support tickets to past stories and evaluate retrieval quality."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from storymart.embeddings.encoders import HashingEncoder
from storymart.embeddings.inputs import load_inputs, refresh_inputs
from storymart.embeddings.texts import FULL, build_group_texts
from storymart.embeddings.vectors import VECTORS, build_vector_index
from storymart.functions.sql import exprs
from storymart.functions.times import period_start, time_literal
from storymart.plans import inputs
from storymart.runtime import materialize, new_scratch_path, union_all
from storymart.search import (
    evidence,
    fallback,
    hybrid,
    kpis,
    learning,
    lexical,
    offline,
    rerank,
    semantic,
)
from storymart.sources.store import Store
from storymart.sources.tables import read_table
from storymart.warehouse.loads import EMBEDDING_INPUTS, GROUPS, NODES, load_warehouse
from storymart.warehouse.structure import build_group_members
from storymart.warehouse.tables import group_table, node_table

# Train/test cutoff: the pilot's reranker is trained on data available before this time and evaluated on later searches.
TRAINING_END = datetime(2026, 3, 30)


def lexical_index(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the lexical index over groups and return its term statistics."""
    return _create_lexical_index(spark, data_dir, output).read(lexical.TERMS)


def lexical_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrieve the top 100 groups per ticket by lexical score."""
    return lexical.lexical_recall(
        read_table(spark, data_dir, "helpdesk_ticket"),
        _create_lexical_index(spark, data_dir),
    )


def vector_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrieve the top 100 groups per ticket by vector similarity, for both full and solution embeddings."""
    return semantic.vector_recall(*_read_tickets_and_vectors(spark, data_dir))


def approx_vector_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrieve the approximate top 100 groups per ticket, trading a little recall for far fewer vector comparisons."""
    tickets, vectors = _read_tickets_and_vectors(spark, data_dir)
    return semantic.IndexedVectors.build(vectors, tickets).recall(tickets)


def scoped_vector_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrieve the five most similar story descriptions per ticket, restricted to its project and customer."""
    return semantic.scoped_vector_recall(*_read_tickets_and_vectors(spark, data_dir))


def approx_nearest_neighbour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the approximate nearest neighbour of each stored group."""
    return semantic.similar_groups(read_table(spark, data_dir, "group_vector"))


def ticket_project_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each ticket's project from its vector and return the predicted and actual projects."""
    return semantic.predict_projects(*_read_tickets_and_vectors(spark, data_dir))


def rank_fusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuse the two vector rankings and the lexical ranking into the top 60 candidates per ticket."""
    tickets, vectors = _read_tickets_and_vectors(spark, data_dir)
    return hybrid.fuse(
        hybrid.recall_lists(tickets, _create_lexical_index(spark, data_dir), vectors)
    ).selectExpr(
        "ticket_id",
        "fused_rank AS rank_no",
        "group_id",
        *(f"{list_name}_rank" for list_name in hybrid.LISTS),
        "fused_score AS score",
    )


def hybrid_ticket_search(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store and return the five most relevant past story groups for every ticket."""
    tickets, vectors = _read_tickets_and_vectors(spark, data_dir)
    _, index = inputs.build_nodes_and_search_index(spark, data_dir)
    return hybrid.write_suggestions(
        tickets, index, vectors, output or new_scratch_path(spark, "suggestions")
    )


def evidence_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three member tasks as supporting evidence for each suggestion."""
    tickets, vectors = _read_tickets_and_vectors(spark, data_dir)
    nodes, index = inputs.build_nodes_and_search_index(spark, data_dir)
    return evidence.evidence_nodes(
        materialize(hybrid.search(tickets, index, vectors)), tickets, nodes, index
    )


def semantic_rerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rerank each ticket's 12 shortlisted groups with a model that scores (ticket, group text) pairs."""
    tickets, vectors = _read_tickets_and_vectors(spark, data_dir)
    members = build_group_members(inputs.tasks(spark, data_dir))
    groups = group_table(members)
    nodes = node_table(members)
    index = hybrid.build_search_index(
        groups, nodes, new_scratch_path(spark, "search_index")
    )
    candidates = hybrid.shortlists(tickets, index, vectors)
    return rerank.rerank_by_model(
        candidates, tickets, build_group_texts(groups, nodes, [FULL])
    )


def search_index_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Index the snapshot warehouse, load the changes, reindex affected groups and return per-group index statistics."""
    warehouse_root, current_tasks = inputs.prepare_incremental_load(spark, data_dir)
    index_root = output or new_scratch_path(spark, "indexes")
    encoder = HashingEncoder(64)
    load_inputs(spark, warehouse_root)
    snapshot_store = Store(spark, warehouse_root)
    hybrid.build_search_index(
        snapshot_store.read(GROUPS), snapshot_store.read(NODES), index_root
    )
    build_vector_index(snapshot_store.read(EMBEDDING_INPUTS), encoder, index_root)

    load_warehouse(
        current_tasks, inputs.links(spark, data_dir), warehouse_root, "incremental"
    )
    refresh_inputs(spark, warehouse_root)
    changed_groups = hybrid.refresh_search_index(
        Store(spark, warehouse_root), index_root, encoder
    )

    index = Store(spark, index_root)
    entries = [
        index.read(lexical.LENGTHS),
        index.read(lexical.POSTINGS)
        .join(index.read(lexical.TERMS), "term")
        .select("group_id", "idf"),
        index.read(VECTORS).select("group_id", "embedding_type"),
        changed_groups.selectExpr("group_id", "true AS changed"),
    ]
    return (
        union_all(entries)
        .groupBy("group_id")
        .agg(
            *exprs(
                "count(changed) > 0 AS refreshed",
                "sum(length) AS n_terms",
                "count(idf) AS n_distinct_terms",
            ),
            *exprs(
                "nvl(sum(idf), 0) AS idf_sum", "int(count(embedding_type)) AS n_vectors"
            ),
        )
        .filter("n_terms IS NOT NULL")
    )


def search_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticket's suggestions, appending recent related work as a fallback when all have low confidence."""
    tickets, vectors = _read_tickets_and_vectors(spark, data_dir)
    _, index = inputs.build_nodes_and_search_index(spark, data_dir)
    return fallback.answer_with_fallback(
        hybrid.boost(hybrid.shortlists(tickets, index, vectors)), tickets, index
    )


def linked_ticket_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure recall at each search stage, using the groups linked to each ticket as ground truth."""
    tickets, vectors = _read_tickets_and_vectors(spark, data_dir)
    return offline.stage_recall(
        tickets, *inputs.build_nodes_and_search_index(spark, data_dir), vectors
    )


def boost_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the final ranking under alternative project and customer boosts, for use in tuning them."""
    tickets, vectors = _read_tickets_and_vectors(spark, data_dir)
    return offline.boost_calibration(
        tickets, *inputs.build_nodes_and_search_index(spark, data_dir), vectors
    )


def retrieval_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the retrieval KPIs for the search pilot."""
    return kpis.compute_retrieval_kpis(*_read_log_and_feedback(spark, data_dir))


def weekly_variant_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the retrieval KPIs per week and experiment variant."""
    search_log, feedback = _read_log_and_feedback(spark, data_dir)
    log_with_week = search_log.withColumn(
        "week_start", period_start("searched_at", "week")
    )
    return kpis.compute_retrieval_kpis(
        log_with_week, feedback, by=["week_start", "variant_name"]
    )


def confidence_threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trade-off between retained and filtered results at each confidence threshold."""
    return kpis.compute_threshold_curve(*_read_log_and_feedback(spark, data_dir))


def approx_search_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate search latency and the number of tickets served, per day and overall."""
    return kpis.estimate_daily_latency(read_table(spark, data_dir, "search_log"))


def learned_reranker(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train a reranker on searches before `TRAINING_END`, save it and apply it to the held-out searches."""
    search_log, feedback = _read_log_and_feedback(spark, data_dir)
    root = output or new_scratch_path(spark, "reranker")
    learning.save_reranker(
        spark, learning.train_reranker(search_log, feedback, TRAINING_END), root
    )
    holdout = kpis.label_suggestions(
        search_log.filter(col("searched_at") >= time_literal(TRAINING_END)), feedback
    )
    reranked = learning.rerank(holdout, learning.load_reranker(spark, root))
    return reranked.select("search_id", "rank_no", "new_rank", "p_useful", "useful")


def _create_lexical_index(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> Store:
    nodes = node_table(build_group_members(inputs.tasks(spark, data_dir)))
    index = Store(spark, output or new_scratch_path(spark, "word_index"))
    lexical.write_lexical_index(index, nodes)
    index.publish()
    return index


def _read_tickets_and_vectors(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "helpdesk_ticket"), read_table(
        spark, data_dir, "group_vector"
    )


def _read_log_and_feedback(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "search_log"), read_table(
        spark, data_dir, "search_feedback"
    )
