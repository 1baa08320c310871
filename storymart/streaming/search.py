"""Streaming jobs for ticket search and search outcome tracking."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from storymart.functions.sql import exprs
from storymart.operators.joins import join_salted, prepare_lookup_table
from storymart.runtime import run_concurrently, materialize, union_all
from storymart.search.hybrid import (
    DEFAULTS,
    SUGGESTION_SCHEMA,
    SUGGESTIONS,
    SearchSettings,
    Vectors,
    search,
)
from storymart.sources.partitions import id_range_partition_sql
from storymart.sources.store import Store
from storymart.streaming.sinks import AVAILABLE_NOW, Trigger, start_store_sink

OUTCOMES = "search_outcomes"
EARLY_EVENTS = "early_events"

SEARCH_COLUMNS = ["search_id", "searched_at", "n_shown"]
EVENT_COLUMNS = ["search_id", "rank_no", "event_kind", "event_at"]

# Maps each outcome column to the event kind whose distinct ranks it stores.
RANK_COLUMN_EVENT_KINDS = {"clicked": "click", "useful": "useful", "applied": "apply"}

SEARCH_ID_PARTITIONING = id_range_partition_sql("search_id")
OUTCOME_SCHEMAS = {
    OUTCOMES: """
        search_id bigint, searched_at timestamp_ntz, n_shown int,
        clicked array<int>, useful array<int>, applied array<int>, no_relevant boolean""",
    EARLY_EVENTS: "search_id bigint, rank_no int, event_kind string, event_at timestamp_ntz",
}


def start_ticket_search(
    tickets: DataFrame,
    index: Store,
    vectors: Vectors,
    root: str,
    settings: SearchSettings = DEFAULTS,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Upsert the suggestions for each micro-batch of tickets into the table under `root`."""

    def upsert_suggestions(store: Store, batch: DataFrame) -> None:
        store.upsert(
            SUGGESTIONS, search(batch, index, vectors, settings), ["ticket_id"]
        )

    tables = {SUGGESTIONS: (SUGGESTION_SCHEMA, id_range_partition_sql("ticket_id"))}
    return start_store_sink(
        tickets, root, SUGGESTIONS, upsert_suggestions, tables, trigger
    )


def start_search_outcomes(
    log: DataFrame,
    feedback: DataFrame,
    root: str,
    within_hours: int = 24,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Join the search log with feedback given within `within_hours` of each search, regardless of arrival time.

    A stream-stream join without a watermark would need unbounded state. Instead, each event is immediately and
    idempotently merged into its search's rank sets, and only events whose search has not arrived yet are
    buffered. Each micro-batch reads and rewrites only the partitions that contain its search ids.
    """
    search_events = log.selectExpr(
        "search_id", "searched_at", "greatest(size(suggestions), 0) AS n_shown"
    )
    combined_stream = union_all([search_events, feedback.select(EVENT_COLUMNS)])

    def merge_batch(store: Store, batch: DataFrame) -> None:
        batch = materialize(batch.distinct())
        search_ids, metrics = prepare_lookup_table(
            batch.select("search_id").distinct(),
            partitions=f"collect_set({SEARCH_ID_PARTITIONING})",
        )
        affected_partitions = metrics["partitions"]
        existing_outcomes, buffered_events = (
            store.read(table, affected_partitions).join(
                search_ids, "search_id", "left_semi"
            )
            for table in OUTCOME_SCHEMAS
        )
        new_searches = (
            batch.filter("n_shown IS NOT NULL")
            .select(SEARCH_COLUMNS)
            .join(existing_outcomes, "search_id", "left_anti")
        )
        searches = materialize(union_all([existing_outcomes, new_searches]))
        events = union_all(
            [batch.filter("n_shown IS NULL").select(EVENT_COLUMNS), buffered_events]
        )
        unmatched_events = events.join(searches, "search_id", "left_anti").distinct()
        run_concurrently(
            store.spark,
            lambda: store.update(
                OUTCOMES,
                search_ids,
                _merge_feedback_events(searches, events, within_hours),
                affected_partitions,
            ),
            lambda: store.update(
                EARLY_EVENTS, search_ids, unmatched_events, affected_partitions
            ),
        )

    tables = {
        table: (schema, SEARCH_ID_PARTITIONING)
        for table, schema in OUTCOME_SCHEMAS.items()
    }
    return start_store_sink(
        combined_stream, root, OUTCOMES, merge_batch, tables, trigger
    )


def read_search_outcomes(store: Store) -> DataFrame:
    """Return the current counts of clicked, useful and applied suggestions for each search."""
    return store.read(OUTCOMES).selectExpr(
        *SEARCH_COLUMNS,
        *(f"size({name}) AS n_{name}" for name in RANK_COLUMN_EVENT_KINDS),
        "array_min(useful) AS first_useful_rank",
        "no_relevant",
    )


def _merge_feedback_events(
    outcomes: DataFrame, events: DataFrame, within_hours: int
) -> DataFrame:
    rank_set_exprs = (
        f"collect_set(rank_no) FILTER (WHERE event_kind = '{kind}' AND rank_no BETWEEN 1 AND n_shown) AS new_{name}"
        for name, kind in RANK_COLUMN_EVENT_KINDS.items()
    )
    updates = (
        join_salted(events, outcomes.select(SEARCH_COLUMNS), ["search_id"], "event_at")
        .filter(
            f"event_at BETWEEN searched_at AND searched_at + INTERVAL {within_hours} HOURS"
        )
        .groupBy("search_id")
        .agg(
            *exprs(
                *rank_set_exprs,
                "bool_or(event_kind = 'no_relevant') AS new_no_relevant",
            )
        )
    )
    return outcomes.join(updates, "search_id", "left").selectExpr(
        *SEARCH_COLUMNS,
        *(
            f"array_union(nvl({name}, array()), nvl(new_{name}, array())) AS {name}"
            for name in RANK_COLUMN_EVENT_KINDS
        ),
        "(no_relevant OR new_no_relevant) IS TRUE AS no_relevant",
    )
