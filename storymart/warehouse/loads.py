"""Full and incremental loads of the warehouse.

A load writes its tables, validates them, writes the watermark and then publishes everything atomically. Until
then readers see the previous version, so a load that fails at any point can safely be rerun.
"""

from __future__ import annotations

import json
import logging
import time
from dataclasses import asdict, dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from storymart.functions.times import utc_now
from storymart.inspection.constraints import (
    ForeignKey,
    NotNull,
    Unique,
    enforce_constraints,
)
from storymart.operators.joins import IdSet, prepare_lookup_table
from storymart.runtime import run_concurrently, repartition_small_input
from storymart.sources.partitions import id_range_partition_sql, estimate_id_spacing
from storymart.sources.store import Store
from storymart.sources.watermarks import read_watermark, write_watermark
from storymart.warehouse.changes import (
    find_affected_groups,
    find_reassigned_tasks,
    get_source_watermark,
    find_tasks_written_after,
)
from storymart.warehouse.structure import (
    build_group_members,
    extract_structure_inputs,
    resolve_structure,
    select_rooted_tasks,
    build_members_for_groups,
)
from storymart.warehouse.tables import STATE_COUNTS, group_table, node_table
from storymart.warehouse.tasks import SCOPE_START

log = logging.getLogger(__name__)

LOAD_MODES = ("full", "incremental")

# Process name under which the load's watermark is stored.
DEFAULT_PROCESS_NAME = "hu_index_v1"

SMALL_LOAD_TASK_THRESHOLD = 1 << 17

GROUPS = "groups"
NODES = "nodes"
STRUCTURE = "structure"
EMBEDDING_INPUTS = "embedding_inputs"

EMBEDDING_INPUT_SCHEMA = """
    group_id bigint, embedding_type string, embedding_text string, project_id bigint, partner_id bigint,
    embedded_at timestamp_ntz, meta string, created_at timestamp_ntz, updated_at timestamp_ntz"""

_AUDIT_COLUMNS = ("is_deleted", "created_at", "updated_at")
WAREHOUSE_RULES = (
    Unique(GROUPS, ("group_id",)),
    Unique(NODES, ("node_id",)),
    ForeignKey(NODES, ("group_id",), GROUPS, ("group_id",)),
    *(
        NotNull(GROUPS, name)
        for name in (
            "group_id",
            "node_count",
            "max_depth",
            *STATE_COUNTS,
            *_AUDIT_COLUMNS,
        )
    ),
    *(NotNull(NODES, name) for name in ("node_id", "group_id", *_AUDIT_COLUMNS)),
)


@dataclass(frozen=True)
class LoadReport:
    """Metrics for a single load. Row counts are table totals after the load."""

    mode: str
    started_at: datetime
    elapsed_seconds: float
    watermark_before: datetime | None
    watermark_after: datetime
    groups_rebuilt: int
    groups_removed: int
    group_rows: int
    node_rows: int

    SCHEMA = """
        mode string, started_at timestamp_ntz, elapsed_seconds double, watermark_before timestamp_ntz,
        watermark_after timestamp_ntz, groups_rebuilt bigint, groups_removed bigint, group_rows bigint,
        node_rows bigint"""

    def to_json(self) -> str:
        return json.dumps(asdict(self), default=datetime.isoformat)


@dataclass(frozen=True)
class RebuildResult:
    """The `groups` that a load removed or rebuilt, and the partitions that it rewrote for them."""

    groups: DataFrame
    partitions: list[int]
    n_rebuilt: int
    n_removed: int


def load_warehouse(
    tasks: DataFrame,
    links: DataFrame,
    root: str,
    mode: str = "full",
    *,
    now: datetime | None = None,
    since: datetime = SCOPE_START,
    process: str = DEFAULT_PROCESS_NAME,
    check_assignees: bool = False,
) -> LoadReport:
    """Load the warehouse under `root` from the tasks and their assignee links, and log the report as JSON.

    'full' overwrites groups and nodes and truncates the embedding inputs. 'incremental' rebuilds the groups
    returned by `find_affected_groups` from all their members and deletes their embedding inputs. Tables are
    partitioned by group id range, and unaffected partitions are neither rewritten nor revalidated. The new
    watermark is derived from the loaded tasks, so edits made during the load are not skipped. With
    `check_assignees`, a task whose links have changed also counts as edited.
    """
    if mode not in LOAD_MODES:
        raise ValueError(f"mode must be one of {LOAD_MODES}, got '{mode}'")
    start_time, now = time.monotonic(), now or utc_now()
    store = Store(tasks.sparkSession, root)
    is_incremental = mode == "incremental" and STRUCTURE in store
    structure, watermark_before, watermark_after, id_spacing = run_concurrently(
        store.spark,
        lambda: resolve_structure(extract_structure_inputs(tasks, since)),
        lambda: read_watermark(store, process) if mode == "incremental" else None,
        lambda: get_source_watermark(tasks, since),
        lambda: None if is_incremental else estimate_id_spacing(tasks, "id"),
    )
    rebuild = None
    if is_incremental:
        rebuild = write_affected_groups(
            store,
            tasks,
            links,
            structure,
            watermark_before,
            now,
            since,
            check_assignees,
        )
    else:
        write_all_groups(store, tasks, links, structure, id_spacing, now, since)

    row_counts, _ = run_concurrently(
        store.spark,
        lambda: _validate_load(store, rebuild),
        lambda: write_watermark(store, process, watermark_after, now),
    )
    report = LoadReport(
        mode=mode,
        started_at=now,
        elapsed_seconds=round(time.monotonic() - start_time, 3),
        watermark_before=watermark_before,
        watermark_after=watermark_after,
        groups_rebuilt=rebuild.n_rebuilt if rebuild else row_counts[GROUPS],
        groups_removed=rebuild.n_removed if rebuild else 0,
        group_rows=row_counts[GROUPS],
        node_rows=row_counts[NODES],
    )
    store.notes["last_load"] = json.loads(report.to_json())
    store.publish()
    log.info(report.to_json())
    return report


def write_all_groups(
    store: Store,
    tasks: DataFrame,
    links: DataFrame,
    structure: DataFrame,
    id_spacing: float,
    now: datetime,
    since: datetime = SCOPE_START,
) -> None:
    """Write the tables for a full load without publishing them.

    `structure` comes from `resolve_structure` and `id_spacing` from `estimate_id_spacing`.
    """
    members = build_group_members(tasks, links, select_rooted_tasks(structure), since)
    group_partition_sql = id_range_partition_sql("group_id", id_spacing)
    task_partition_sql = id_range_partition_sql("task_id", id_spacing)
    n_tasks, n_partitions = structure.selectExpr(
        "count(*)", f"size(collect_set({task_partition_sql}))"
    ).first()
    # Large inputs are already distributed by the shuffle join with the structure.
    distributed_members = (
        repartition_small_input(members, "hu_id")
        if n_tasks < SMALL_LOAD_TASK_THRESHOLD
        else members
    )
    run_concurrently(
        store.spark,
        lambda: store.replace(
            GROUPS, group_table(members, now), group_partition_sql, n_partitions
        ),
        lambda: store.replace(
            NODES,
            node_table(distributed_members, now),
            group_partition_sql,
            n_partitions,
        ),
        lambda: store.replace(STRUCTURE, structure, task_partition_sql, n_partitions),
    )
    store.clear(EMBEDDING_INPUTS, EMBEDDING_INPUT_SCHEMA, group_partition_sql)


def write_affected_groups(
    store: Store,
    tasks: DataFrame,
    links: DataFrame,
    structure: DataFrame,
    watermark: datetime,
    now: datetime,
    since: datetime = SCOPE_START,
    check_assignees: bool = False,
) -> RebuildResult:
    """Write the changes for an incremental load without publishing them."""
    rooted_structure = select_rooted_tasks(structure)
    edited_ids = find_tasks_written_after(tasks, watermark)
    if check_assignees:
        edited_ids = edited_ids.union(
            find_reassigned_tasks(store.read(NODES), links)
        ).distinct()
    affected_groups = find_affected_groups(
        select_rooted_tasks(store.read(STRUCTURE)), rooted_structure, edited_ids
    )
    rebuild, _ = run_concurrently(
        store.spark,
        lambda: replace_groups(
            store, affected_groups, tasks, links, rooted_structure, now, since
        ),
        lambda: store.synchronize(STRUCTURE, structure),
    )
    return rebuild


def replace_groups(
    store: Store,
    affected_groups: DataFrame,
    tasks: DataFrame,
    links: DataFrame,
    structure: DataFrame,
    now: datetime,
    since: datetime = SCOPE_START,
) -> RebuildResult:
    """Delete all rows of `affected_groups` and insert rebuilt rows for the groups still in `structure`."""
    affected_groups, metrics = prepare_lookup_table(
        affected_groups,
        rebuilt="count_if(still_exists)",
        partitions=f"collect_set({store.partitioning(GROUPS)})",
    )
    group_ids = affected_groups.select("group_id")
    partitions = metrics["partitions"]
    if partitions:
        members = build_members_for_groups(tasks, links, structure, group_ids, since)
        new_rows = {
            GROUPS: group_table(members, now),
            NODES: node_table(members, now),
            EMBEDDING_INPUTS: None,
        }
        run_concurrently(
            store.spark,
            *(
                partial(store.update, table, group_ids, new_rows[table], partitions)
                for table in new_rows
            ),
        )
    return RebuildResult(
        group_ids,
        partitions,
        metrics["rebuilt"],
        metrics["n_rows"] - metrics["rebuilt"],
    )


def _validate_load(store: Store, rebuild: RebuildResult | None) -> dict[str, int]:
    """Enforce the constraints on the partitions that a load wrote, and return the full tables' row counts.

    A group and its nodes share a partition, so only rebuilt node ids need a cross-partition uniqueness check.
    """
    full_tables = {table: store.read(table) for table in (GROUPS, NODES)}
    if rebuild is None:
        return enforce_constraints(full_tables, WAREHOUSE_RULES)
    rewritten = {table: store.read(table, rebuild.partitions) for table in full_tables}
    rebuilt_node_ids = (
        rewritten[NODES].join(rebuild.groups, "group_id", "left_semi").select("node_id")
    )
    rewritten["rebuilt_nodes"] = IdSet.of(rebuilt_node_ids, "node_id").keep(
        full_tables[NODES], "node_id"
    )
    rules = (*WAREHOUSE_RULES, Unique("rebuilt_nodes", ("node_id",)))
    *row_counts, _ = run_concurrently(
        store.spark,
        full_tables[GROUPS].count,
        full_tables[NODES].count,
        lambda: enforce_constraints(rewritten, rules),
    )
    return dict(zip(full_tables, row_counts))
