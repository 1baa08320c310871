"""The three texts that represent a group in the vector index.

Indexing is neutral: every text is whole and in a stable order. Weights and cuts belong to search.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr, lit

from storymart.functions.sql import exprs
from storymart.operators.joins import (
    NARROW_TABLE_BYTES,
    join_salted,
    prepare_lookup_table,
)
from storymart.operators.ranking import require_positive, with_running_total
from storymart.runtime import materialize, union_all
from storymart.warehouse.tasks import DONE

FULL, SOLUTION, DESCRIPTION = EMBEDDING_TYPES = ("full", "solution", "hu_description")

# An anchor with a shorter description is too poor to stand for its group alone.
MIN_ANCHOR_CHARS = 80

# A group's members are sorted and merged in segments of about this many bytes, each by its own task.
SEGMENT_BYTES = 1 << 22
BYTES_PER_MEMBER = 64

MEMBER_ORDER = ("depth", "create_date", "node_id")

# Each body has a head and a tail. These conditions on a member `m` say whose descriptions they are made of.
SECTIONS = {
    FULL: ("true", "false"),
    SOLUTION: ("m.is_done", "NOT m.is_done"),
    DESCRIPTION: ("m.is_anchor", "m.is_child"),
}
MEMBER_STRUCT_SQL = f"""
    struct({", ".join(MEMBER_ORDER)}, state <=> '{DONE}' AS is_done, node_id = group_id AS is_anchor,
           parent_id <=> group_id AS is_child, description_clean AS text) AS m"""

LENGTH_LIMITS = tuple(256 << doublings for doublings in range(8))

CHUNK_CHARS = 2000

FULL_FIELD_LABELS = {
    "group_id": "Group",
    "project_id": "Project",
    "partner_id": "Customer",
    "root_id": "Root task",
    "node_count": "Tasks",
    "max_depth": "Depth",
    "min_create_date": "Created",
    "max_write_date": "Last edited",
}
TRACE_ID_LABELS = {
    "helpdesk_ticket_ids": "Tickets",
    "sale_order_ids": "Sale orders",
    "sale_line_ids": "Sale lines",
}
SOLUTION_FIELD_LABELS = {
    "group_id": "Group",
    "done_nodes": "Done",
    "in_progress_nodes": "In progress",
    "canceled_nodes": "Canceled",
}


def build_group_texts(
    groups: DataFrame,
    nodes: DataFrame,
    types: Sequence[str] = EMBEDDING_TYPES,
    min_anchor_chars: int = MIN_ANCHOR_CHARS,
) -> DataFrame:
    """A row per group and `embedding_type`: the group's columns, its `body` and the `embedding_text` around it.

    'full' has the group's facts, all descriptions by depth, creation and id, and its trace ids. 'solution' has
    the state counts and the same descriptions, finished tasks first. 'hu_description' is the anchor's
    description, and its children's too if `description_source` says so.
    """
    with_children = f"length(head) < {min_anchor_chars} AND tail != ''"
    framed = {
        FULL: _join_lines_sql(
            *_labelled_fields_sql(FULL_FIELD_LABELS),
            "body",
            *_labelled_fields_sql(TRACE_ID_LABELS, "nullif(array_join({}, ', '), '')"),
        ),
        SOLUTION: _join_lines_sql(*_labelled_fields_sql(SOLUTION_FIELD_LABELS), "body"),
        DESCRIPTION: "body",
    }
    body = (
        "group_id",
        "embedding_type",
        f"if({with_children}, 'anchor_plus_children', 'anchor_only') AS description_source",
        f"if(embedding_type != '{DESCRIPTION}' OR {with_children}, {_join_lines_sql('head', 'tail')}, head) AS body",
    )
    by_type = " ".join(f"WHEN '{name}' THEN {framed[name]}" for name in types)
    sections = _build_sections(with_segments(nodes), types)
    joined = union_all(
        groups.join(part.selectExpr(*body).hint("merge"), "group_id")
        for part in sections
    )
    return joined.selectExpr(
        "*", f"CASE embedding_type {by_type} END AS embedding_text"
    )


def with_segments(nodes: DataFrame) -> DataFrame:
    """Add the `segment` in which each description starts, by the running size of its group's ordered members.

    It is null in the groups that fit one segment. Only sizes are sorted, never texts.
    """
    size = f"nvl(octet_length(description_raw), 0) + {BYTES_PER_MEMBER} AS size"
    sizes = nodes.selectExpr("group_id", *MEMBER_ORDER, size)
    totals = sizes.groupBy("group_id").agg(expr("sum(size) AS total"))
    oversized, seen = prepare_lookup_table(
        totals.filter(f"total > {SEGMENT_BYTES}").select("group_id")
    )
    if not seen["n_rows"]:
        return nodes.withColumn("segment", expr("bigint(NULL)"))
    members = materialize(sizes.join(oversized, "group_id", "left_semi"))
    starts = with_running_total(members, ["group_id"], MEMBER_ORDER, "size")
    segments = starts.selectExpr(
        "node_id", f"(running_total - size) DIV {SEGMENT_BYTES} AS segment"
    )
    return nodes.join(
        prepare_lookup_table(segments, NARROW_TABLE_BYTES)[0], "node_id", "left"
    )


def compute_truncation_stats(
    nodes: DataFrame,
    limits: Sequence[int] = LENGTH_LIMITS,
    min_anchor_chars: int = MIN_ANCHOR_CHARS,
) -> DataFrame:
    """What cutting the bodies of each `embedding_type` at each `limit_chars` would cost. No text is composed.

    Of `n_texts` bodies with `n_chars` in all, `n_over` are longer and lose `chars_lost`. `n_tasks_cut`
    descriptions would lose their end or more, `n_done_cut` of them of finished tasks.
    """
    members = nodes.selectExpr(
        "group_id", MEMBER_STRUCT_SQL, "length(description_clean) AS n"
    )
    members = materialize(
        members.withColumn("m", col("m").dropFields("text")).filter(
            "n > 0 OR m.is_anchor"
        )
    )
    poor = members.filter(f"m.is_anchor AND n < {min_anchor_chars}").selectExpr(
        "group_id", "true AS is_poor"
    )
    sections = (
        f"'{name}', CASE WHEN {head} THEN 0 WHEN {tail} THEN 1 END"
        for name, (head, tail) in SECTIONS.items()
    )
    pieces = (
        join_salted(members, poor, ["group_id"], "m.node_id", "left")
        .selectExpr(
            "*",
            "m.*",
            f"stack({len(SECTIONS)}, {', '.join(sections)}) AS (embedding_type, section)",
        )
        .filter(
            f"section = 0 OR section = 1 AND (embedding_type != '{DESCRIPTION}' OR is_poor)"
        )
        .drop("m")
    )
    # A piece accounts for its own characters and for the line break before it, unless it comes first.
    placed = with_running_total(
        pieces,
        ["embedding_type", "group_id"],
        ["section", *MEMBER_ORDER],
        "n + int(n > 0)",
    )
    placed = placed.selectExpr(
        "*", "running_total - 1 AS last", "greatest(running_total - n - 2, 0) AS before"
    )
    all_types = nodes.sparkSession.range(1).selectExpr(
        f"explode(array{EMBEDDING_TYPES}) AS embedding_type"
    )
    is_cut = "n > 0 AND last > limit_chars"
    return (
        union_all([placed, all_types])
        .withColumn("limit_chars", explode(lit(sorted(set(limits)))))
        .groupBy("embedding_type", "limit_chars")
        .agg(
            *exprs(
                "count_if(is_anchor) AS n_texts",
                f"count_if({is_cut} AND before <= limit_chars) AS n_over",
                "sum(if(n > 0, last - before, 0)) AS n_chars",
                f"sum(if({is_cut}, last - greatest(before, limit_chars), 0)) AS chars_lost",
                f"count_if({is_cut}) AS n_tasks_cut",
                f"count_if({is_cut} AND is_done) AS n_done_cut",
            )
        )
    )


def chunk_bodies(nodes: DataFrame, part_chars: int = CHUNK_CHARS) -> DataFrame:
    """Each group's `full_body` in consecutive parts, for groups too long for a model or for one value.

    A part's `text` begins at `start_char` of the body, counted from 0. It holds the `n_nodes` descriptions that
    begin within one span of `part_chars` characters, each of them whole. No task ever holds a whole group.
    """
    require_positive(part_chars=part_chars)
    described = nodes.filter("description_clean != ''")
    sizes = described.selectExpr(
        "group_id", *MEMBER_ORDER, "length(description_clean) + 1 AS size"
    )
    starts = with_running_total(materialize(sizes), ["group_id"], MEMBER_ORDER, "size")
    return (
        described.join(
            starts.selectExpr("node_id", "running_total - size AS start"), "node_id"
        )
        .groupBy("group_id", expr(f"start DIV {part_chars}"))
        .agg(
            expr(
                "sort_array(collect_list(struct(start, description_clean AS text))) AS members"
            )
        )
        .selectExpr(
            "group_id",
            "members[0].start AS start_char",
            "size(members) AS n_nodes",
            "array_join(members.text, '\\n') AS text",
        )
    )


def _build_sections(
    nodes: DataFrame, types: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """The `head` and the `tail` of each group's body of each type, from one shuffle of the descriptions.

    A body is one value, so one task has to hold it in the end. For a group of several segments that task only
    strings together the finished segments of one type. Those groups come second and apart, so that all others
    stay partitioned by group and meet its row without another shuffle.
    """

    def joined(selected: str) -> str:
        return (
            f"array_join(filter(members, m -> m.text != '' AND {selected}).text, '\\n')"
        )

    typed = ", ".join(
        f"'{name}', {', '.join(map(joined, SECTIONS[name]))}" for name in types
    )
    members = nodes.selectExpr("group_id", "segment", MEMBER_STRUCT_SQL)
    members = members.filter(
        " OR ".join(condition for name in types for condition in SECTIONS[name])
    )

    def composed(chosen: str, *keys: str) -> DataFrame:
        gathered = (
            members.filter(chosen)
            .groupBy(*keys)
            .agg(expr("sort_array(collect_list(m)) AS members"))
        )
        return gathered.selectExpr(
            *keys, f"stack({len(types)}, {typed}) AS (embedding_type, head, tail)"
        )

    strung = (
        f"array_join(array_remove(parts.{name}, ''), '\\n') AS {name}"
        for name in ("head", "tail")
    )
    stitched = (
        composed("segment IS NOT NULL", "group_id", "segment")
        .groupBy("group_id", "embedding_type")
        .agg(expr("sort_array(collect_list(struct(segment, head, tail))) AS parts"))
        .selectExpr("group_id", "embedding_type", *strung)
    )
    return composed("segment IS NULL", "group_id"), stitched


def _join_lines_sql(*texts: str) -> str:
    """SQL that puts each text on a line of its own, skipping null and empty ones."""
    return f"array_join(array_remove(array({', '.join(texts)}), ''), '\\n')"


def _labelled_fields_sql(
    labels: dict[str, str], as_text: str = "CAST({} AS STRING)"
) -> list[str]:
    return [
        f"concat('{label}: ', {as_text.format(column)})"
        for column, label in labels.items()
    ]
