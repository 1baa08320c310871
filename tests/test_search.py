"""Tests for search invariants and parameters. Results on the data lake are compared with SQL elsewhere."""

from __future__ import annotations

from datetime import datetime

import numpy as np
import pytest
from storymart.embeddings.vectors import build_vector_index
from storymart.plans.inputs import build_nodes_and_search_index
from storymart.search import learning
from storymart.search.kpis import label_suggestions
from storymart.sources.tables import read_table
from tests.building import make_links_df, collect_sorted_rows, make_tasks_df


@pytest.fixture(scope="module")
def data_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def lake(spark, data_dir):
    """Return the tickets, nodes, search index and vectors."""
    tickets, vectors = (
        read_table(spark, data_dir, name)
        for name in ("helpdesk_ticket", "group_vector")
    )
    return tickets, *build_nodes_and_search_index(spark, data_dir), vectors


def test_future_feedback_does_not_leak_into_reranker_training(spark, data_dir):
    search_log, feedback = (
        read_table(spark, data_dir, name) for name in ("search_log", "search_feedback")
    )
    cutoff = datetime(2026, 3, 1)
    future_feedback = search_log.selectExpr(
        "search_id",
        "2 AS rank_no",
        "'useful' AS event_kind",
        f"TIMESTAMP_NTZ '{cutoff}' AS received_at",
    )
    weights = learning.train_reranker(search_log, feedback, cutoff)
    assert weights == learning.train_reranker(
        search_log,
        feedback.unionByName(future_feedback, allowMissingColumns=True),
        cutoff,
    )

    untrained_ranking = learning.rerank(
        label_suggestions(search_log, feedback),
        learning.train_reranker(search_log, future_feedback, cutoff),
    )
    assert collect_sorted_rows(
        untrained_ranking.selectExpr("p_useful", "new_rank = rank_no").distinct()
    ) == [(0.5, True)]
