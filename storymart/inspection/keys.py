"""Foreign key inspection and orphan row detection."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, lit, struct, to_json

from storymart.functions.sql import exprs, quoted, string_literal
from storymart.functions.times import JSON_OPTIONS
from storymart.inspection.constraints import ForeignKey, audit_constraints
from storymart.operators.joins import prepare_lookup_table
from storymart.operators.ranking import require_positive, get_top_n
from storymart.runtime import (
    create_local_df,
    materialize,
    materialize_with_metrics,
    union_all,
)
from storymart.sources.store import Store

# Foreign keys of the task tables, for callers without a relations table. File exports do not preserve constraints.
ERP_FOREIGN_KEYS = (
    ForeignKey("project_task", ("parent_id",), "project_task", ("id",), on_delete="n"),
    ForeignKey("project_task", ("partner_id",), "res_partner", ("id",), on_delete="n"),
    ForeignKey(
        "project_task",
        ("helpdesk_ticket_id",),
        "helpdesk_ticket",
        ("id",),
        on_delete="n",
    ),
    ForeignKey(
        "helpdesk_ticket", ("partner_id",), "res_partner", ("id",), on_delete="n"
    ),
    ForeignKey(
        "project_task_user_rel", ("task_id",), "project_task", ("id",), on_delete="c"
    ),
)

RELATION_COLUMNS = ("table_name", "key_columns", "ref_table", "ref_columns")
FINDINGS = "key_findings"

DIRECTIONS = ("outbound", "inbound", "both")
KEY_LABELS = (
    "direction",
    "constraint_name",
    "table_name",
    "column_name",
    "ref_table",
    "ref_column",
    "on_delete",
    "on_update",
)


def read_foreign_keys(relations: DataFrame) -> list[ForeignKey]:
    """Parse foreign keys from the `RELATION_COLUMNS` of a relations table, one key per row.

    Composite key columns are comma-separated. `on_delete` and `on_update` are optional.
    """

    def parse_key(row: dict) -> ForeignKey:
        columns, ref_columns = (
            tuple(map(str.strip, row[field].split(",")))
            for field in ("key_columns", "ref_columns")
        )
        actions = {
            name: row[name] for name in ("on_delete", "on_update") if row.get(name)
        }
        return ForeignKey(
            row["table_name"], columns, row["ref_table"], ref_columns, **actions
        )

    return list(dict.fromkeys(parse_key(row.asDict()) for row in relations.collect()))


def audit_foreign_keys(
    tables: Mapping[str, DataFrame], keys: Sequence[ForeignKey], root: str
) -> DataFrame:
    """Count total rows, null-key rows, orphan rows and distinct orphan values for each foreign key.

    Each orphan row is published as JSON, along with the key it violates, to the findings table under `root`. A key
    with an unknown table or column raises before anything is written. All keys share one shuffle of value counts,
    and full rows are joined only against the orphan values.
    """
    if not keys:
        raise ValueError("An audit needs at least one key")
    tables = {
        name: tables[name]
        for name in {name for key in keys for name in (key.table, key.ref_table)}
    }
    value_exprs = [_key_values_sql(tables, key) for key in keys]
    store = Store(tables[keys[0].table].sparkSession, root)
    relation_rows = (
        (key.table, ",".join(key.columns), key.ref_table, ",".join(key.ref_columns))
        for key in keys
    )
    label_cols = [
        lit(list(values))[col("key_no")].alias(name)
        for name, values in zip(RELATION_COLUMNS, zip(*relation_rows))
    ]

    def unpivot_keys(table: str, sides: Sequence[int]) -> DataFrame:
        stack_rows = [
            f"{key_no}, {side}, {value_exprs[key_no][side]}"
            for key_no, key in enumerate(keys)
            for side in sides
            if (key.table, key.ref_table)[side] == table
        ]
        stack_expr = f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (key_no, side, value)"
        return tables[table].selectExpr("struct(*) AS row", stack_expr)

    value_counts = (
        union_all(unpivot_keys(table, (0, 1)).drop("row") for table in tables)
        .groupBy("key_no", "value")
        .agg(
            *exprs(
                "count_if(side = 0) AS n",
                "value IS NOT NULL AND max(side) = 0 AS dangles",
            )
        )
        .groupBy(
            "key_no",
            *exprs("value IS NULL AS is_null", "if(dangles, value, NULL) AS bad_value"),
        )
        .agg(expr("sum(n) AS n"))
        .transform(materialize)
    )
    orphan_values, _ = prepare_lookup_table(
        value_counts.selectExpr("key_no", "bad_value AS value").dropna()
    )
    findings = union_all(
        unpivot_keys(table, (0,))
        .join(orphan_values, ["key_no", "value"], "left_semi")
        .select(
            *label_cols,
            col("value").alias("bad_value"),
            to_json("row", JSON_OPTIONS).alias("row_data"),
        )
        for table in sorted({key.table for key in keys})
    )
    store.replace(FINDINGS, findings)
    store.publish()

    count_conditions = {
        "n_rows": "n > 0",
        "n_null": "is_null",
        "n_orphans": "bad_value IS NOT NULL",
    }
    sum_exprs = (
        f"sum(if({condition}, n, 0)) AS {name}"
        for name, condition in count_conditions.items()
    )
    all_keys = store.spark.range(len(keys)).selectExpr("int(id) AS key_no")
    key_stats = (
        union_all([value_counts, all_keys])
        .groupBy("key_no")
        .agg(*exprs(*sum_exprs, "count(bad_value) AS n_bad_values"))
    )
    return key_stats.select(*label_cols, *count_conditions, "n_bad_values")


def _key_values_sql(tables: Mapping[str, DataFrame], key: ForeignKey) -> list[str]:
    """Build SQL expressions for the key value on the referencing and referenced sides.

    Each column is cast to the common type of both sides, then to string. The value is null if any column is null.
    """
    sides = ((key.table, key.columns), (key.ref_table, key.ref_columns))
    for table, columns in sides:
        if missing_columns := set(columns) - set(tables[table].columns):
            raise KeyError(
                f"{key.name} names the unknown columns {sorted(missing_columns)} of '{table}'"
            )
    child_df, parent_df = (
        tables[table].select(*map(quoted, columns)) for table, columns in sides
    )
    common_dtypes = child_df.union(parent_df).dtypes

    def build_value_sql(columns: Sequence[str]) -> str:
        cast_exprs = (
            f"string(CAST({quoted(name)} AS {data_type}))"
            for name, (_, data_type) in zip(columns, common_dtypes)
        )
        return f"if({' OR '.join(f'{quoted(name)} IS NULL' for name in columns)}, NULL, array({', '.join(cast_exprs)}))"

    return [build_value_sql(columns) for _, columns in sides]


def describe_foreign_keys(
    tables: Mapping[str, DataFrame],
    table: str,
    direction: str = "both",
    keys: Sequence[ForeignKey] = ERP_FOREIGN_KEYS,
) -> DataFrame:
    """List the outbound and/or inbound foreign keys of `table` with their `n_orphans`, one row per column pair.

    A self-referencing key is listed in both directions.
    """
    if direction not in DIRECTIONS:
        raise ValueError(f"direction must be one of {DIRECTIONS}, got '{direction}'")
    rows_by_key = {
        key: [
            (
                side,
                key.name,
                key.table,
                column,
                key.ref_table,
                ref_column,
                key.on_delete,
                key.on_update,
            )
            for side, side_table in (
                ("outbound", key.table),
                ("inbound", key.ref_table),
            )
            if side_table == table and direction in (side, "both")
            for column, ref_column in zip(key.columns, key.ref_columns)
        ]
        for key in keys
    }
    matching_keys = [key for key in keys if rows_by_key[key]]
    labels = create_local_df(
        tables[table].sparkSession,
        [
            {"rule_no": i, **dict(zip(KEY_LABELS, row))}
            for i, key in enumerate(matching_keys)
            for row in rows_by_key[key]
        ],
        ", ".join(["rule_no int", *(f"{label} string" for label in KEY_LABELS)]),
    )
    if not matching_keys:
        return labels.selectExpr(*KEY_LABELS, "0L AS n_orphans")
    orphan_counts = (
        audit_constraints(tables, matching_keys)
        .selectExpr("rule_no", "n_violations AS n_orphans")
        .join(labels, "rule_no")
    )
    report = orphan_counts.orderBy("direction", "constraint_name", "column_name").limit(
        sum(map(len, rows_by_key.values()))
    )
    return report.selectExpr(*KEY_LABELS, "n_orphans")


def find_orphans(
    df: DataFrame,
    column: str,
    ref_df: DataFrame,
    ref_column: str,
    sample: int = 10,
    key: Sequence[str] = (),
) -> DataFrame:
    """Return the first `sample` rows whose non-null `column` has no match in `ref_df`, with the total orphan count.

    Rows are ordered by the orphan value and then by the `key` columns, which are included in the output. `row_data`
    is the full row as JSON. Only rows with the first `sample` orphan values are read in full, and none are shuffled.
    """
    require_positive(sample=sample)
    value_counts = (
        df.selectExpr(f"{quoted(column)} AS value")
        .filter("value IS NOT NULL")
        .groupBy("value")
        .count()
    )
    ref_values = ref_df.selectExpr(f"{quoted(ref_column)} AS value").distinct()
    orphan_values, metrics = materialize_with_metrics(
        value_counts.join(ref_values, "value", "left_anti"), total="sum(count)"
    )
    sample_values = (
        orphan_values.selectExpr("value AS _bad_value")
        .orderBy("_bad_value")
        .limit(sample)
    )
    orphan_rows = df.join(
        broadcast(sample_values), expr(f"{quoted(column)} = _bad_value"), "left_semi"
    ).select(
        *map(quoted, key),
        *exprs(
            f"{quoted(column)} AS bad_value",
            f"{metrics['total'] or 0}L AS n_orphans_total",
        ),
        to_json(struct("*"), JSON_OPTIONS).alias("row_data"),
    )
    return get_top_n(orphan_rows, ["bad_value", *map(quoted, key), "row_data"], sample)


def get_declared_key(keys: Sequence[ForeignKey], table: str, column: str) -> ForeignKey:
    """Return the foreign key declared on `column`. Raise unless there is exactly one and it is not composite."""
    matching_keys = [
        key for key in keys if key.table == table and column in key.columns
    ]
    if len(matching_keys) != 1:
        raise ValueError(
            f"{len(matching_keys)} declared keys cover {table}.{column}; name the target instead"
        )
    if len(matching_keys[0].columns) > 1:
        raise ValueError(
            f"{table}.{column} is only part of the composite key {matching_keys[0].name}"
        )
    return matching_keys[0]


def declared_orphans(
    tables: Mapping[str, DataFrame],
    table: str,
    column: str,
    sample: int = 10,
    key: Sequence[str] = (),
    keys: Sequence[ForeignKey] = ERP_FOREIGN_KEYS,
) -> DataFrame:
    """Run `find_orphans` against the declared foreign key's target, adding `ref_table` and `ref_column`."""
    foreign_key = get_declared_key(keys, table, column)
    (ref_column,) = foreign_key.ref_columns
    return find_orphans(
        tables[table], column, tables[foreign_key.ref_table], ref_column, sample, key
    ).selectExpr(
        "rank_no",
        *map(quoted, key),
        "bad_value",
        f"{string_literal(foreign_key.ref_table)} AS ref_table",
        f"{string_literal(ref_column)} AS ref_column",
        "n_orphans_total",
        "row_data",
    )


def count_external_id_orphans(
    external_ids: DataFrame, targets: Mapping[str, DataFrame]
) -> DataFrame:
    """For each `model`, count the `res_id` values with no matching `id` in that model's table.

    `targets` maps model names to their tables. Other models are counted but have `checked` set to false.
    """
    target_ids = union_all(
        table.selectExpr(
            f"{string_literal(model)} AS model", "id AS res_id", "true AS found"
        )
        for model, table in targets.items()
    )
    is_checked = f"model IN ({', '.join(map(string_literal, targets))})"
    is_orphan = "res_id IS NOT NULL AND found IS NULL"
    return (
        external_ids.groupBy("model", "res_id")
        .agg(expr("count(*) AS n"))
        .join(target_ids, ["model", "res_id"], "left")
        .groupBy("model")
        .agg(
            *exprs(
                f"{is_checked} AS checked",
                "sum(n) AS n_rows",
                "sum(if(res_id IS NULL, n, 0)) AS n_null",
                f"if({is_checked}, sum(if({is_orphan}, n, 0)), NULL) AS n_orphans",
                f"if({is_checked}, count_if({is_orphan}), NULL) AS n_bad_values",
            )
        )
    )
