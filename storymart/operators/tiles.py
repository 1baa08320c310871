"""Exact tiled top-k matching, for scores that would otherwise require a cross join.

A tile pairs one block of queries with one block of the corpus. Each tile is scored in a single task, which keeps
the queries and their running top-k in memory while streaming the corpus, and emits only each query's top matches.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, desc, expr
from pyspark.sql.types import ArrayType, StructType

from storymart.functions.numbers import score_desc
from storymart.functions.sql import exprs
from storymart.operators.arrays import Candidates, TopKAccumulator, iter_chunks, runs
from storymart.operators.joins import join_null_safe, prepare_lookup_table
from storymart.operators.ranking import SortOrder, require_positive, get_top_k_per_group
from storymart.runtime import (
    materialize_with_metrics,
    union_all,
    configure_arrow_batch_size,
)

# Tile size limits. A task keeps all of a tile's queries in memory, but only `ROWS_PER_BATCH` corpus vectors.
QUERY_BLOCK_ROWS = 1 << 15
CORPUS_BLOCK_ROWS = 1 << 21
MAX_BLOCK_VALUES = 1 << 24
BLOCK_MATCHES = 1 << 22
ROWS_PER_BATCH = 1 << 13

# Corpus batches contain fewer rows when the average row size exceeds this.
ROW_BYTES = 1 << 9

# Small tiles are packed into one task, up to about this many rows.
ROWS_PER_TASK = 1 << 17

# Tiles are split to use idle cores, but not below this many comparisons.
MIN_TILE_SIZE = 1 << 20
MAX_TASKS = 1 << 18

# A query's top-k is rebuilt for each corpus block, so cap how many ways a block is split to use idle cores.
MAX_SPLITS = 4

# Takes queries, corpus rows, k and per-query score thresholds. Yields the candidates for each query's top k.
ScoringFunction = Callable[[pa.Table, pa.Table, int, np.ndarray], Iterator[Candidates]]

# Consumes one tile as a stream of record batches and yields its results.
TileTask = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def find_top_k_matches(
    queries: DataFrame,
    corpus: DataFrame,
    score_fn: ScoringFunction,
    k: int,
    by: Sequence[str] = (),
    exclude_self: bool = False,
    rows_at_once: int | None = None,
) -> DataFrame:
    """Return each query's top `k` corpus rows by `score_fn`, among rows with the same `by` values.

    `queries` has `query_id` and `corpus` has `match_id`. Both have the array column `vector`. Other columns are
    passed through, except query columns that start with '_'. The result adds `score` and `rank_no`, with ties
    broken by the lowest `match_id`. With `exclude_self`, a query never matches the row with its own id.

    Each `by` group is split into blocks according to its size, so a skewed group becomes many tiles and a small
    one stays a single tile. The inputs are read twice, first to compute group sizes. That first pass skips the
    corpus vectors, since a task only keeps a bounded chunk of the corpus in memory regardless of vector length.
    `score_fn` receives the corpus in `match_id` order, at most `rows_at_once` rows at a time.
    """
    require_positive(k=k)
    query_cols = [
        name
        for name in queries.columns
        if name != "vector" and not name.startswith("_")
    ]
    match_cols = [
        name for name in corpus.columns if name != "vector" and name not in by
    ]
    rows = union_all(
        [
            queries.selectExpr("*", "true AS _is_query"),
            corpus.selectExpr("*", "false AS _is_query"),
        ]
    )
    schema = rows.selectExpr(
        *query_cols, *match_cols, "0D AS score", "0 AS rank_no"
    ).schema.toNullable()
    rows_at_once = rows_at_once or ROWS_PER_BATCH

    def search_tile(tile: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sides = runs(tile, ["_is_query"])
        first_side = next(sides)
        first_batch = next(first_side)
        if not first_batch["_is_query"][0].as_py():
            return
        query_table = pa.Table.from_batches([first_batch, *first_side]).combine_chunks()
        top_k = TopKAccumulator(len(query_table), k)
        payload_chunks = []
        corpus_offset = 0
        for corpus_chunk in iter_chunks(
            next(sides, ()), rows_at_once, rows_at_once * ROW_BYTES
        ):
            # Copy the chunk so that the retained columns do not keep the whole batch in memory.
            corpus_chunk = corpus_chunk.take(np.arange(len(corpus_chunk)))
            if exclude_self:
                query_ids = query_table["query_id"].to_numpy()
                match_ids = corpus_chunk["match_id"].to_numpy()
            for query_idx, match_idx, scores in score_fn(
                query_table, corpus_chunk, k + exclude_self, top_k.bars
            ):
                mask = (
                    query_ids[query_idx] != match_ids[match_idx]
                    if exclude_self
                    else slice(None)
                )
                top_k.offer(
                    query_idx[mask],
                    (corpus_offset + match_idx[mask]).astype(np.int32),
                    scores[mask],
                )
            payload_chunks.append(corpus_chunk.select(match_cols))
            corpus_offset += len(corpus_chunk)
        if payload_chunks:
            payload = pa.concat_tables(payload_chunks).combine_chunks()
            for query_idx, match_idx, *ranking in top_k.ranked():
                columns = [
                    *query_table.select(query_cols).take(query_idx).columns,
                    *payload.take(match_idx).columns,
                ]
                yield from pa.table(
                    [*columns, *ranking], names=schema.names
                ).to_batches()

    vector_sizes = queries.selectExpr(
        *by, "true AS _is_query", "size(vector) AS size"
    ).union(corpus.selectExpr(*by, "false", "0"))
    replicated, n_tasks, max_corpus_blocks = _replicate_to_tiles(
        rows, vector_sizes, by, k
    )
    matches = map_tiles(
        replicated,
        by,
        [desc("_is_query"), asc_nulls_last("match_id")],
        n_tasks,
        search_tile,
        schema,
    )
    return merge_matches(matches, k, by) if max_corpus_blocks > 1 else matches


def merge_matches(matches: DataFrame, k: int, by: Sequence[str] = ()) -> DataFrame:
    """Merge each query's partial results from multiple corpus blocks into its overall top `k`."""
    return get_top_k_per_group(
        matches, ["query_id", *by], [score_desc("score"), "match_id"], k
    )


def block_count_sql(n_rows: str, dim: str, max_rows: int) -> str:
    """Return SQL for the number of blocks needed for `n_rows` arrays of up to `dim` values."""
    return f"ceil({n_rows} * greatest(1D / {max_rows}, {dim} / {MAX_BLOCK_VALUES}))"


def map_tiles(
    rows: DataFrame,
    by: Sequence[str],
    order: SortOrder,
    n_tasks: int,
    task: TileTask,
    schema: StructType | str,
) -> DataFrame:
    """Apply `task` to each `by` and `_tile` group, sorted by `order`. Tiles are assigned to tasks round-robin.

    Tiles are small but compute-heavy, so neither hash nor size-based partitioning would balance the load.
    Null arrays are passed to `task` as empty arrays.
    """
    configure_arrow_batch_size(rows.sparkSession)
    n_tasks = min(n_tasks, MAX_TASKS)
    # Array columns from one side are null on the other, and Arrow takes quadratic time on consecutive null arrays.
    array_cols = [
        field.name for field in rows.schema if isinstance(field.dataType, ArrayType)
    ]
    rows = rows.withColumns(
        {name: expr(f"nvl({name}, array())") for name in array_cols}
    )
    assigned = rows.selectExpr("*", f"int(pmod(_tile, {n_tasks})) AS _task")
    keys = ["_tile", *by]

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for tile in runs(batches, keys):
            yield from task(tile)
        # The Python worker is reused, so its memory pool would otherwise retain the freed memory.
        pa.default_memory_pool().release_unused()

    return (
        assigned.repartitionById(n_tasks, "_task")
        .sortWithinPartitions(*keys, *order)
        .mapInArrow(process_partition, schema)
    )


def _replicate_to_tiles(
    rows: DataFrame, vector_sizes: DataFrame, by: Sequence[str], k: int
) -> tuple[DataFrame, int, int]:
    """Replicate each query across one row of its group's tile grid, and each corpus row down one column.

    Also returns the number of tasks required and the column count of the widest grid.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    metric_exprs = {
        "tasks": "sum(_tasks)",
        "tiles": "sum(_down * _across)",
        "down": "max(_down)",
        "across": "max(_across)",
    }
    grids, metrics = prepare_lookup_table(
        _plan_tile_grids(vector_sizes, by, k, cores), **metric_exprs
    )
    if by:
        rows = join_null_safe(rows, grids.drop("_tasks"), by)
    else:
        grid_shape = (
            f"{metrics['down'] or 1}L AS _down",
            f"{metrics['across'] or 1}L AS _across",
        )
        rows = rows.selectExpr("*", *grid_shape, "0L AS _first")

    row_start = "_first + pmod(xxhash64(query_id), _down) * _across"
    column_start = "_first + pmod(xxhash64(match_id), _across)"
    replicated = rows.selectExpr(
        "* EXCEPT (_down, _across, _first)",
        f"""explode(if(_is_query, sequence({row_start}, {row_start} + _across - 1),
                                  sequence({column_start}, _first + _down * _across - 1, _across))) AS _tile""",
    )
    n_tasks = max(min(cores, metrics["tiles"] or 1), math.ceil(metrics["tasks"] or 0))
    return replicated, n_tasks, metrics["across"] or 1


def _plan_tile_grids(
    vector_sizes: DataFrame, by: Sequence[str], k: int, cores: int
) -> DataFrame:
    """Return each group's grid shape (`_down`, `_across`), first tile id (`_first`) and task count (`_tasks`).

    Cores are allocated to groups in proportion to their pair counts. Among the grids whose tiles fit in a task,
    each group gets the one that needs the fewest task waves, with ties broken by the fewest shuffled rows.
    """
    size_exprs = exprs(
        "count_if(_is_query) AS asking",
        "count_if(NOT _is_query) AS held",
        "max(size) AS dim",
    )
    groups = (
        vector_sizes.groupBy(*by).agg(*size_exprs).filter("asking > 0 AND held > 0")
    )
    groups = groups.selectExpr("*", "double(asking) * held AS pairs")
    core_share = "1"
    first_tile = "0L"
    if by:
        groups, metrics = materialize_with_metrics(groups, all_pairs="sum(pairs)")
        core_share = f"pairs / {metrics['all_pairs'] or 1}D"
        group_keys = ", ".join(by)
        # Assign consecutive tile ids across the few multi-tile groups, so that their tiles do not share a task.
        tile_offset = f"sum(tiles) OVER (PARTITION BY if(tiles > 1, NULL, hash({group_keys})) ORDER BY {group_keys}) - tiles"
        first_tile = f"if(tiles > 1, {tile_offset}, hash({group_keys}))"
    group_cores = f"bigint(greatest(1, least(round({cores} * {core_share}), ceil(pairs / {MIN_TILE_SIZE}))))"
    min_grid_cols, max_grid_cols = (
        f"ceil({splits} * held / {CORPUS_BLOCK_ROWS})" for splits in (1, MAX_SPLITS)
    )
    query_blocks = block_count_sql(
        "asking", "dim", min(QUERY_BLOCK_ROWS, max(1, BLOCK_MATCHES // k))
    )
    grid_rows = f"greatest({query_blocks}, ceil(cores / across))"
    best_grid = f"""array_min(transform(sequence({min_grid_cols}, {max_grid_cols}), across -> struct(
        ceil({grid_rows} * across / cores) AS turns, {grid_rows} * held + across * asking * {k + 1} AS moved,
        {grid_rows} AS down, across AS across)))"""
    task_fraction = f"pairs / {QUERY_BLOCK_ROWS * CORPUS_BLOCK_ROWS} + (asking + held) / {ROWS_PER_TASK}"
    return (
        groups.selectExpr("*", f"{group_cores} AS cores")
        .selectExpr("*", f"{best_grid} AS grid")
        .selectExpr(
            "*",
            "grid.down AS _down",
            "grid.across AS _across",
            "grid.down * grid.across AS tiles",
        )
        .selectExpr(
            *by,
            "_down",
            "_across",
            f"{first_tile} AS _first",
            f"if(tiles > 1, tiles, {task_fraction}) AS _tasks",
        )
    )
