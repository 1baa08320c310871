"""Compute roots, depths, cycles and subtree totals of a parent-pointer table, for trees of any depth.

All three operators use pointer jumping. Each row represents a segment of its ancestor path, and each iteration
concatenates segments, so the number of iterations is logarithmic in the depth. No iteration builds the full
transitive closure, and every iteration is materialized in the shared directory.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from storymart.functions.sql import exprs, quoted
from storymart.runtime import fits_broadcast, materialize_with_metrics, union_all

PATH_SEGMENT_SCHEMA = StructType(
    [
        StructField(
            "_next", LongType()
        ),  # node after the segment, or null at the end of the path
        StructField("_mark", LongType()),  # first marked node in the segment
        StructField("_top", LongType()),  # last node in the segment
        StructField(
            "_trapped", BooleanType()
        ),  # whether the segment reached a cycle within a single block
        StructField("_nodes", LongType()),  # segment length in nodes
        StructField(
            "_pieces", LongType()
        ),  # number of initial segments concatenated into this one
    ]
)
PATH_SEGMENT_BYTES = 64

# Ids are unique, so a block of consecutive ids has at most 2 ** ID_BLOCK_BITS rows, regardless of tree shape.
ID_BLOCK_BITS = 16
ID_BLOCK = f"shiftright(id, {ID_BLOCK_BITS})"

# Broadcast hops need no shuffle, so an iteration takes several. With shuffle joins, doubling moves the least data.
MAX_BROADCAST_HOPS = 7

# Size estimates compound across self-joins and checkpoints and slow down planning. Writing a table resets them.
PASSES_PER_TABLE_WRITE = 3


def _can_broadcast_segments(df: DataFrame, n_rows: int) -> bool:
    return fits_broadcast(df.sparkSession, n_rows * PATH_SEGMENT_BYTES)


def _join_path_segments(
    df: DataFrame, segments: DataFrame, n_segments: int
) -> tuple[DataFrame, list[str]]:
    """Left-join `segments` to `df` on `_next`, once per hop. Return the result and its table aliases in hop order."""
    can_broadcast = _can_broadcast_segments(segments, n_segments)
    if can_broadcast:
        segments = broadcast(segments)
    links = [
        f"link{i}" for i in range(1 + (MAX_BROADCAST_HOPS if can_broadcast else 1))
    ]
    joined = df.alias(links[0])
    for left_alias, right_alias in zip(links, links[1:]):
        joined = joined.join(
            segments.alias(right_alias),
            expr(f"{right_alias}.id = {left_alias}._next"),
            "left",
        )
    return joined, links


def _qualified_columns_sql(links: Sequence[str], column: str) -> str:
    return ", ".join(f"{link}.{column}" for link in links)


def resolve_hierarchy(nodes: DataFrame, marked: str = "false") -> DataFrame:
    """Add `root_id`, `depth`, `marked_id` and `has_child` to rows with a unique bigint `id` and a `parent_id`.

    A root is a node whose parent is null or missing from `nodes`. `marked_id` is the nearest ancestor, including
    the node itself, that satisfies the SQL condition `marked`. Nodes on or below a cycle have no root and get
    null `root_id`, `depth` and `marked_id`. Other columns are carried through each iteration, so keep them narrow.
    """
    passthrough_cols = [*map(quoted, nodes.columns), "has_child"]
    progress_metrics = {
        "n_open": "count(_next)",
        "longest": "max(if(_next IS NULL, _pieces, 0))",
    }
    paths, metrics = materialize_with_metrics(
        _resolve_paths_within_blocks(nodes, marked),
        other_blocks=f"max({ID_BLOCK}) - min({ID_BLOCK})",
        **progress_metrics,
    )
    if not metrics["other_blocks"]:
        # With a single block, any parent id outside it refers to a missing node.
        return _select_hierarchy_columns(paths, passthrough_cols, has_ended="true")

    cross_block_parents = _get_frontier_ids(paths, metrics["n_open"]).toDF("_parent")
    segments = paths.selectExpr("id", *PATH_SEGMENT_SCHEMA.names)
    n_segments = metrics["n_rows"]
    finished, span, max_finished_length = [], 1, 0
    for iteration in count(1):
        max_finished_length = max(max_finished_length, metrics["longest"] or 0)
        # An unresolved path can only reach a root through a finished path of `span - 1` initial segments.
        if not metrics["n_open"] or max_finished_length < span - 1:
            break
        finished.append(paths.filter("_next IS NULL"))
        paths = paths.filter("_next IS NOT NULL")
        if not _can_broadcast_segments(segments, n_segments):
            # Prune segments that no unresolved path points to, since later iterations cannot need them.
            referenced = segments.join(
                _get_frontier_ids(paths, metrics["n_open"]), "id", "left_semi"
            )
            segments, segment_metrics = materialize_with_metrics(referenced)
            n_segments = segment_metrics["n_rows"]
        joined, links = _join_path_segments(paths, segments, n_segments)
        extended = joined.selectExpr(
            *(f"{links[0]}.{name}" for name in passthrough_cols),
            f"{links[-1]}._next",
            f"coalesce({_qualified_columns_sql(links, '_mark')}) AS _mark",
            *(
                f"coalesce({_qualified_columns_sql(links[::-1], name)}) AS {name}"
                for name in ("_top", "_trapped")
            ),
            *(
                " + ".join(f"nvl({link}.{name}, 0)" for link in links) + f" AS {name}"
                for name in ("_nodes", "_pieces")
            ),
        )
        paths, metrics = materialize_with_metrics(
            extended, iteration % PASSES_PER_TABLE_WRITE == 0, **progress_metrics
        )
        segments = segments.filter("_next IS NULL").union(
            paths.selectExpr("id", *PATH_SEGMENT_SCHEMA.names)
        )
        n_segments += metrics["n_rows"]
        span *= len(links)

    paths = union_all([*finished, paths]).join(
        cross_block_parents, expr("id = _parent"), "left"
    )
    paths = paths.withColumn("has_child", expr("has_child OR _parent IS NOT NULL"))
    return _select_hierarchy_columns(paths, passthrough_cols, has_ended="_next IS NULL")


def _select_hierarchy_columns(
    paths: DataFrame, passthrough_cols: Sequence[str], has_ended: str
) -> DataFrame:
    hierarchy_exprs = {
        "root_id": "_top",
        "depth": "int(_nodes - 1)",
        "marked_id": "_mark",
    }
    return paths.selectExpr(
        *passthrough_cols,
        *(
            f"if({has_ended} AND NOT _trapped, {value}, NULL) AS {name}"
            for name, value in hierarchy_exprs.items()
        ),
    )


def _resolve_paths_within_blocks(nodes: DataFrame, marked: str) -> DataFrame:
    """Add each node's initial segment (`PATH_SEGMENT_SCHEMA`): the part of its path within its own id block.

    With sequential ids, most parents are in the same block as their children, so most paths are resolved here
    without a join. Any other id assignment gives the same result after a few more iterations.
    """
    schema = StructType(
        [*nodes.schema, StructField("has_child", BooleanType()), *PATH_SEGMENT_SCHEMA]
    )

    def resolve_blocks(batches: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        table = pa.Table.from_batches(batches).combine_chunks()
        ids = table["id"].to_numpy()
        is_marked = table["_marked"].to_numpy()
        parents = table["parent_id"].fill_null(0).to_numpy()
        has_parent = table["parent_id"].is_valid().to_numpy()
        row_idx = np.arange(len(ids))
        parent_idx = np.searchsorted(ids, parents).clip(max=len(ids) - 1)
        has_local_parent = has_parent & (ids[parent_idx] == parents)
        leaves_block = (
            has_parent
            & ~has_local_parent
            & (parents >> ID_BLOCK_BITS != ids >> ID_BLOCK_BITS)
        )

        top_idx = np.where(has_local_parent, parent_idx, row_idx)
        hops = has_local_parent.astype(np.int64)
        marked_idx = np.where(is_marked, row_idx, top_idx)
        for _ in range(len(ids).bit_length()):
            top_idx, hops, marked_idx = (
                top_idx[top_idx],
                hops + hops[top_idx],
                marked_idx[marked_idx],
            )
        new_columns = [
            np.bincount(parent_idx[has_local_parent], minlength=len(ids)) > 0,
            pa.array(parents[top_idx], mask=~leaves_block[top_idx]),
            pa.array(ids[marked_idx], mask=~is_marked[marked_idx]),
            ids[top_idx],
            has_local_parent[top_idx],
            hops + 1,
            np.ones_like(hops),
        ]
        return pa.table(
            [*table.drop_columns("_marked").columns, *new_columns], names=schema.names
        ).to_batches()

    def resolve_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffered = []
        for batch in batches:
            block_ids = batch["id"].to_numpy() >> ID_BLOCK_BITS
            if (
                buffered
                and buffered[-1]["id"][-1].as_py() >> ID_BLOCK_BITS != block_ids[-1]
            ):
                last_block_start = int(np.searchsorted(block_ids, block_ids[-1]))
                yield from resolve_blocks([*buffered, batch[:last_block_start]])
                buffered, batch = [], batch[last_block_start:]
            buffered.append(batch)
        if buffered:
            yield from resolve_blocks(buffered)

    flagged = nodes.selectExpr("*", f"({marked}) IS TRUE AS _marked")
    sorted_nodes = flagged.repartition(expr(ID_BLOCK)).sortWithinPartitions("id")
    return sorted_nodes.mapInArrow(resolve_partition, schema)


def _get_frontier_ids(paths: DataFrame, n_unresolved: int) -> DataFrame:
    """Return the distinct `_next` ids of the `n_unresolved` unresolved paths."""
    ids = paths.filter("_next IS NOT NULL").selectExpr("_next AS id").distinct()
    return broadcast(ids) if _can_broadcast_segments(ids, n_unresolved) else ids


def detect_cycles(rootless: DataFrame) -> DataFrame:
    """Return `id`, `parent_id`, `on_cycle` and `cycle_id` for nodes that `resolve_hierarchy` finds no root for.

    `cycle_id` is the minimum id on the cycle that the node is on or leads into. After enough pointer jumps,
    the `_next` pointers target exactly the nodes on cycles.
    """
    paths, metrics = materialize_with_metrics(
        rootless.selectExpr("id", "parent_id", "parent_id AS _next", "id AS _lowest"),
        as_table=True,
    )
    n_nodes = n_targets = metrics["n_rows"]
    span = 1
    for iteration in count(1):
        if span >= n_nodes:
            break
        joined, links = _join_path_segments(
            paths, paths.selectExpr("id", "_next", "_lowest"), n_nodes
        )
        extended = joined.selectExpr(
            f"{links[0]}.id",
            f"{links[0]}.parent_id",
            f"{links[-1]}._next",
            f"least({_qualified_columns_sql(links, '_lowest')}) AS _lowest",
            f"{links[0]}._lowest AS _lowest_before",
        )
        paths, metrics = materialize_with_metrics(
            extended,
            iteration % PASSES_PER_TABLE_WRITE == 0,
            n_lowered="count_if(_lowest < _lowest_before)",
        )
        span *= len(links)
        prev_n_targets = n_targets
        n_targets = paths.select("_next").distinct().count()
        if n_targets == prev_n_targets and not metrics["n_lowered"]:
            break

    cycle_nodes = paths.selectExpr("_next AS id", "true AS on_cycle").distinct()
    return (
        paths.join(paths.selectExpr("id AS _next", "_lowest AS cycle_id"), "_next")
        .join(cycle_nodes, "id", "left")
        .selectExpr("id", "parent_id", "on_cycle IS NOT NULL AS on_cycle", "cycle_id")
    )


def aggregate_subtrees(nodes: DataFrame, sum_cols: Sequence[str]) -> DataFrame:
    """Return each `id` with its subtree `height` and subtree totals of `sum_cols`, including the node itself.

    `nodes` is a forest with `id`, `parent_id` and `depth`. Before each iteration, a node's totals cover `span`
    levels and `_next` is its ancestor `span` levels up. The iteration adds the node's totals to that ancestor's.
    """
    agg_exprs = exprs(
        "max(_next) AS _next",
        "max(height) AS height",
        *(f"sum({c}) AS {c}" for c in sum_cols),
    )
    initial = nodes.selectExpr(
        "id",
        "if(depth > 0, parent_id, NULL) AS _next",
        "0L AS height",
        "depth",
        *sum_cols,
    )
    totals, metrics = materialize_with_metrics(
        initial, as_table=True, n_open="count(_next)", deepest="max(depth)"
    )
    totals = totals.drop("depth")
    max_depth = metrics["deepest"] or 0
    finished, span = [], 1
    for iteration in count(1):
        if span > max_depth:
            break
        finished.append(totals.filter("_next IS NULL"))
        active = totals.filter("_next IS NOT NULL")
        joined, links = _join_path_segments(
            active, active.selectExpr("id", "_next"), metrics["n_open"]
        )
        totals = (
            joined.selectExpr(
                f"posexplode(array({links[0]}.id, {_qualified_columns_sql(links[:-1], '_next')})) AS (_hops, id)",
                f"{links[-1]}._next",
                "height",
                *sum_cols,
            )
            .filter("id IS NOT NULL")
            .selectExpr(
                "id",
                "if(_hops = 0, _next, NULL) AS _next",
                f"height + _hops * {span}L AS height",
                *sum_cols,
            )
        )
        span *= len(links)
        if span <= max_depth:
            totals, metrics = materialize_with_metrics(
                totals.groupBy("id").agg(*agg_exprs),
                iteration % PASSES_PER_TABLE_WRITE == 0,
                n_open="count(_next)",
            )
    subtree_totals = union_all([*finished, totals]).groupBy("id").agg(*agg_exprs)
    return subtree_totals.selectExpr("id", "int(height) AS height", *sum_cols)
