"""Tests for report parameters, tie-breaking and errors. Results on the data lake are compared with SQL elsewhere."""

from __future__ import annotations

import time
from datetime import date, datetime
from pathlib import Path

import pytest

from storymart.functions.numbers import format_bytes
from storymart.functions.text import tokenize, word_count
from storymart.inspection import duplicates, keys, profiles, texts
from storymart.inspection.constraints import (
    Check,
    ForeignKey,
    NotNull,
    Unique,
    audit_constraints,
)
from storymart.sources.store import Store
from tests.building import make_df, collect_sorted_rows

COMPOSITE_FOREIGN_KEY = ForeignKey(
    "lines", ("a", "b"), "heads", ("x", "y"), on_delete="c"
)


@pytest.fixture
def tables(spark):
    return {
        "lines": make_df(
            spark,
            "a int, b string",
            (1, "x"),
            (1, "y"),
            (1, "y"),
            (2, None),
            (2, None),
            (None, "z"),
        ),
        "heads": make_df(spark, "x bigint, y string", (1, "x"), (1, "x"), (2, "y")),
    }


def test_text_flags(spark):
    cases = {
        "": "is_empty",
        "   ": "is_empty is_html_only",
        "\n": "",
        "<p\n>&NBSP;&#160;</p>": "is_html_only",
        "<>": "",
        "subFEATURE\n\t:": "has_feature",
        "<b>Scenario</b>&nbsp;:": "has_scenario",
        "feature\xa0:": "",
        "<a title='feature:'>x": "",
        "THEN,given(when)": "has_gwt",
        "🙂dado cuando¿entonces\n": "has_gwt",
        "given cuando then": "",
        "dadoñ cuando entonces": "",
        "given_ when then": "",
        "𝐀given when then": "",
    }
    flagged_rows = texts.text_flags(
        make_df(spark, "text string", *zip(cases)), "text", keep=["text"]
    ).collect()
    assert {
        row.text: " ".join(
            flag for flag, value in row.asDict().items() if value is True
        )
        for row in flagged_rows
    } == cases


def test_many_unclosed_tags_are_cleaned_in_linear_time(spark):
    unclosed_tags_df = spark.range(1).selectExpr(
        "concat('<b>', repeat('<', 500000 + int(id))) AS text"
    )
    start_time = time.monotonic()
    assert collect_sorted_rows(
        texts.text_flags(unclosed_tags_df, "text"), "plain_len"
    ) == [(500_000,)]
    assert time.monotonic() - start_time < 30


def test_tokenize_and_word_count_handle_unicode(spark):
    text = "Año_2 İSTANBUL ΟΔΟΣ\xa0x² 数据\x1fe-mail"
    actual = (
        make_df(spark, "t string", (text,))
        .select(tokenize("t"), word_count("t"))
        .first()
    )
    assert actual[0] == [
        "año",
        "2",
        "İSTANBUL".lower(),
        "οδος",
        "x",
        "数据",
        "e",
        "mail",
    ]
    assert actual[1] == len(text.split())


def test_format_bytes_returns_human_readable_sizes(spark):
    sizes = {
        0: "0 bytes",
        10239: "10239 bytes",
        10240: "10 kB",
        10752: "11 kB",
        20 << 20: "20 MB",
        1 << 54: "16384 TB",
    }
    assert collect_sorted_rows(
        make_df(spark, "n bigint", *zip(sizes)).select("n", format_bytes("n"))
    ) == list(sizes.items())


def test_date_profile_accepts_date_type_and_keeps_latest_periods(harsh_spark):
    dates_df = make_df(
        harsh_spark,
        "d date",
        (date(2025, 12, 28),),
        (date(2025, 12, 29),),
        (date(2026, 1, 4),),
        (None,),
    )
    assert collect_sorted_rows(
        profiles.profile_dates(dates_df, "d", ["week"], limit=1),
        "rank_no",
        "bucket_start",
        "n",
        "n_null",
    ) == [
        (0, None, 4, 1),
        (1, datetime(2025, 12, 29), 2, None),
    ]


def test_frequent_values_are_detected_in_long_tailed_data(spark):
    values = spark.range(400_000).selectExpr(
        "if(id % 100 = 0, -1, if(id % 250 = 1, -2, id)) AS v"
    )
    ((value, estimate),) = collect_sorted_rows(
        profiles.estimate_frequent_values(values, ["v"]), "frequent_value", "est_count"
    )
    assert value == -1 and abs(estimate - 4000) <= 400


def test_finds_duplicates_on_multiple_columns(tables):
    duplicates_df = duplicates.find_duplicates(tables["lines"], ["b", "a"], locator="a")
    assert [tuple(row) for row in duplicates_df.collect()] == [
        (1, "y", 1, 2, [1, 1]),
        (2, None, 2, 2, [2, 2]),
    ]
    assert collect_sorted_rows(
        duplicates.find_duplicates(tables["lines"], ["a"], locator="b", min_count=3),
        "a",
    ) == [(1,)]


def test_audit_counts_each_kind_of_violation(tables):
    rules = [
        Unique("lines", ("a", "b")),
        NotNull("lines", "b"),
        Check("lines", "a < 2"),
        COMPOSITE_FOREIGN_KEY,
    ]
    actual = collect_sorted_rows(
        audit_constraints(tables, [*rules, NotNull("heads", "x")]),
        "rule_no",
        "n_violations",
        "n_rows",
    )
    assert actual == [(0, 2, 6), (1, 2, None), (2, 2, None), (3, 2, 3), (4, 0, None)]


def test_composite_key_is_listed_once_per_column_pair(tables):
    inbound_keys = keys.describe_foreign_keys(
        tables, "heads", "inbound", [COMPOSITE_FOREIGN_KEY]
    )
    assert collect_sorted_rows(
        inbound_keys, "column_name", "ref_column", "n_orphans"
    ) == [("a", "x", 2), ("b", "y", 2)]
    assert keys.describe_foreign_keys(
        tables, "heads", "outbound", [COMPOSITE_FOREIGN_KEY]
    ).isEmpty()


def test_audits_foreign_keys_from_relations_table_and_stores_orphans(
    spark, tables, root
):
    schema = ", ".join(
        f"{name} string" for name in (*keys.RELATION_COLUMNS, "on_delete")
    )
    foreign_keys = keys.read_foreign_keys(
        make_df(spark, schema, ("lines", "a, b", "heads", "x,y", "c"))
    )
    assert foreign_keys == [COMPOSITE_FOREIGN_KEY]
    for invalid_key in (
        ForeignKey("lines", ("a",), "absent", ("x",)),
        ForeignKey("lines", ("absent",), "heads", ("x",)),
    ):
        with pytest.raises(KeyError, match="absent"):
            keys.audit_foreign_keys(tables, [*foreign_keys, invalid_key], root)
    assert not Path(root).exists()
    assert collect_sorted_rows(keys.audit_foreign_keys(tables, foreign_keys, root)) == [
        ("lines", "a,b", "heads", "x,y", 6, 3, 2, 1)
    ]
    findings = collect_sorted_rows(
        Store(spark, root).read(keys.FINDINGS), "key_columns", "bad_value", "row_data"
    )
    assert findings == [("a,b", ["1", "y"], '{"a":1,"b":"y"}')] * 2


@pytest.mark.parametrize(
    ("declared", "complaint"),
    [
        ([], "0 declared keys"),
        ([COMPOSITE_FOREIGN_KEY] * 2, "2 declared keys"),
        ([COMPOSITE_FOREIGN_KEY], "composite"),
    ],
)
def test_orphan_check_requires_exactly_one_single_column_key(
    tables, declared, complaint
):
    with pytest.raises(ValueError, match=complaint):
        keys.declared_orphans(tables, "lines", "a", keys=declared)


@pytest.mark.parametrize(
    "call",
    [
        lambda df: profiles.profile_nulls(df, threshold=1.5),
        lambda df: profiles.profile_dates(df, "id", ["hour"]),
        lambda df: profiles.profile_dates(df, "id", limit=0),
        lambda df: profiles.profile_columns(df, ["id"], top_n=0),
        lambda df: duplicates.find_duplicates(df, ["id"], min_count=1),
        lambda df: keys.find_orphans(df, "id", df, "id", sample=0),
        lambda df: keys.describe_foreign_keys({"t": df}, "t", "sideways"),
    ],
)
def test_invalid_parameters_are_rejected(spark, call):
    with pytest.raises(ValueError):
        call(spark.range(1))
