"""Key, not-null and check constraints. File storage does not enforce them, so jobs validate the data."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame

from storymart.functions.sql import exprs, quoted, string_literal
from storymart.runtime import union_all


@dataclass(frozen=True)
class Unique:
    """Unique key on `columns`, treating nulls as equal. Each row after the first per key is a violation."""

    table: str
    columns: tuple[str, ...]
    kind: ClassVar[str] = "unique"

    @property
    def name(self) -> str:
        return f"{self.table}_{'_'.join(self.columns)}_key"


@dataclass(frozen=True)
class NotNull:
    """`column` must not be null."""

    table: str
    column: str
    kind: ClassVar[str] = "not_null"

    @property
    def name(self) -> str:
        return f"{self.table}_{self.column}_not_null"

    @property
    def condition(self) -> str:
        return f"{quoted(self.column)} IS NOT NULL"


@dataclass(frozen=True)
class Check:
    """The SQL `condition` must not be false. As in a SQL CHECK constraint, null passes."""

    table: str
    condition: str
    kind: ClassVar[str] = "check"

    @property
    def name(self) -> str:
        return f"{self.table} ({self.condition})"


@dataclass(frozen=True)
class ForeignKey:
    """Rows where all `columns` are non-null must have a matching row in `ref_table`.

    Referential actions are informational only: 'a' no action, 'r' restrict, 'c' cascade, 'n' set null,
    'd' set default.
    """

    table: str
    columns: tuple[str, ...]
    ref_table: str
    ref_columns: tuple[str, ...]
    on_delete: str = "a"
    on_update: str = "a"
    kind: ClassVar[str] = "foreign_key"

    def __post_init__(self) -> None:
        if len(self.columns) != len(self.ref_columns):
            raise ValueError(
                f"{self.name} pairs {self.columns} with {self.ref_columns}"
            )

    @property
    def name(self) -> str:
        return f"{self.table}_{'_'.join(self.columns)}_fkey"


Constraint = Unique | NotNull | Check | ForeignKey


class ConstraintViolationError(RuntimeError):
    """Raised when data violates a constraint that a job depends on."""


def audit_constraints(
    tables: Mapping[str, DataFrame], rules: Sequence[Constraint]
) -> DataFrame:
    """Return each rule's zero-based `rule_no`, `table_name`, `rule_kind`, `rule_name` and `n_violations`.

    For unique and foreign keys, `n_rows` is the number of rows checked. All rules share a single shuffle of
    keys with map-side aggregation, so no join is needed and hot keys do not cause skew.
    """
    if not rules:
        raise ValueError("An audit needs at least one rule")

    def rule_attribute_sql(attribute: str) -> str:
        return f"array({', '.join(string_literal(getattr(rule, attribute)) for rule in rules)})[rule_no]"

    audit_rows = union_all(_build_audit_rows(tables, rules))
    violations = f"""CASE {rule_attribute_sql("kind")} WHEN '{Unique.kind}' THEN greatest(n - 1, 0)
                     ELSE if(n_targets = 0, n, 0) END"""
    return (
        audit_rows.groupBy(
            *(name for name in audit_rows.columns if name != "is_target")
        )
        .agg(*exprs("count_if(NOT is_target) AS n", "count_if(is_target) AS n_targets"))
        .groupBy("rule_no")
        .agg(*exprs(f"sum({violations}) AS n_violations", "sum(n) AS n_rows"))
        .selectExpr(
            "rule_no",
            f"{rule_attribute_sql('table')} AS table_name",
            f"{rule_attribute_sql('kind')} AS rule_kind",
            f"{rule_attribute_sql('name')} AS rule_name",
            "n_violations",
            f"if({rule_attribute_sql('kind')} IN {Unique.kind, ForeignKey.kind}, n_rows, NULL) AS n_rows",
        )
    )


def enforce_constraints(
    tables: Mapping[str, DataFrame], rules: Sequence[Constraint]
) -> dict[str, int]:
    """Raise `ConstraintViolationError` if any rule fails. Return the row count of each table with a `Unique` rule."""
    results = sorted(audit_constraints(tables, rules).collect())
    if errors := [
        f"{row.rule_name} fails in {row.n_violations} rows"
        for row in results
        if row.n_violations
    ]:
        raise ConstraintViolationError("; ".join(errors))
    return {
        row.table_name: row.n_rows for row in results if row.rule_kind == Unique.kind
    }


def _build_audit_rows(
    tables: Mapping[str, DataFrame], rules: Sequence[Constraint]
) -> Iterator[DataFrame]:
    """Yield the rows to aggregate: source and referenced keys for key rules, and violations of row-level rules."""
    key_prefixes: dict[tuple[str, ...], str] = {}
    row_rules: dict[str, dict[int, str]] = {}
    for rule_no, rule in enumerate(rules):
        if isinstance(rule, NotNull | Check):
            row_rules.setdefault(rule.table, {})[rule_no] = f"NOT ({rule.condition})"
            continue
        sides = [(tables[rule.table], rule.columns, False)]
        if isinstance(rule, ForeignKey):
            not_null = " AND ".join(
                f"{quoted(name)} IS NOT NULL" for name in rule.columns
            )
            sides = [
                (sides[0][0].filter(not_null), rule.columns, False),
                (tables[rule.ref_table], rule.ref_columns, True),
            ]
        # Keys with the same data types share columns, which keeps the shuffled rows narrow.
        dtypes = dict(tables[rule.table].dtypes)
        prefix = key_prefixes.setdefault(
            tuple(dtypes[name] for name in rule.columns), f"key_{len(key_prefixes)}"
        )
        for df, columns, is_target in sides:
            key_exprs = (
                f"{quoted(name)} AS {prefix}_{i}" for i, name in enumerate(columns)
            )
            yield df.selectExpr(
                f"{rule_no} AS rule_no", f"{is_target} AS is_target", *key_exprs
            )

    for table, predicates in row_rules.items():
        failed_rules = ", ".join(
            f"if({predicate}, {rule_no}, NULL)"
            for rule_no, predicate in predicates.items()
        )
        invalid_rows = tables[table].filter(" OR ".join(predicates.values()))
        yield invalid_rows.selectExpr(
            f"explode(array_compact(array({failed_rules}))) AS rule_no",
            "false AS is_target",
        )
    # A placeholder row, excluded from both counts, ensures every rule has a result even if its table is empty.
    yield tables[rules[0].table].sparkSession.range(0, len(rules), 1, 1).selectExpr(
        "int(id) AS rule_no"
    )
