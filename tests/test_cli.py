"""End-to-end CLI tests, from ingesting a dump to exporting suggestions."""

from __future__ import annotations

import json
from pathlib import Path

import pytest

from storymart.cli import main
from storymart.plans.inspection.jobs import LAKE_RELATIONS


@pytest.fixture
def run(spark, capsys, data_root, tmp_path):
    def run_command(command: str) -> str:
        main(
            [
                arg.format(dump=data_root / "sf0.001", out=tmp_path)
                for arg in command.split()
            ]
        )
        return capsys.readouterr().out

    return run_command


def test_pipeline_runs_end_to_end(run):
    assert "project_task_user_rel" in run("ingest --dump {dump} --lake {out}/lake")
    report = json.loads(run("load --lake {out}/lake --warehouse {out}/wh"))
    assert report["mode"] == "full" and report["node_rows"] > report["group_rows"] > 0
    assert f"{report['group_rows']} groups" in run("texts --warehouse {out}/wh")
    assert "vectors" in run(
        "embed --warehouse {out}/wh --vectors {out}/vectors --model hashing-32"
    )
    assert "hashing-8" in run(
        "benchmark --warehouse {out}/wh --runs {out}/runs --models hashing-8 --sample-size 4"
    )
    assert "[hashing-8]" in run("runs --runs {out}/runs --keep-days 0")
    assert f"{report['group_rows']} groups" in run(
        "index --warehouse {out}/wh --index {out}/index"
    )
    search_command = "search --lake {out}/lake --index {out}/index --vectors {out}/vectors --suggestions {out}/found"
    assert "full: 3 of" in run(
        "cells --lake {out}/lake --vectors {out}/vectors --cells {out}/cells --probes 3"
    )
    search_command += " --cells {out}/cells"
    export_dir = Path(
        run(
            f"{search_command} --model hashing-32 --top-k 2 --json {{out}}/export"
        ).strip()
    )
    lines = [
        line
        for path in export_dir.glob("*.json")
        for line in path.read_text().splitlines()
    ]
    assert {json.loads(line)["rank_no"] for line in lines} == {1, 2}


@pytest.mark.parametrize(
    ("report", "shown"),
    [
        ("tables --like project% --with-size", " kB"),
        ("columns --table res_partner --only-used", "boolean"),
        (
            "keys --table res_partner --direction inbound",
            "helpdesk_ticket_partner_id_fkey",
        ),
        ("models --like project.task", "project_task"),
        ("summary --like ir_module%", "installed"),
        ("nulls --table project_task --threshold 0.5", "date_deadline"),
        (
            "duplicates --table project_task --by state priority --limit 1",
            "project_task.parquet#",
        ),
        ("orphans --table project_task --column parent_id", "ref_table"),
        (
            "orphans --table group_vector --column group_id --ref-table project_task",
            "n_orphans_total",
        ),
        ("column --table project_task --column state --top-n 1", "1_done"),
        ("text --table helpdesk_ticket --column ticket_text", "plain_len_p95"),
        ("dates --table project_task --column write_date --bucket year", "2026-01-01"),
    ],
)
def test_inspect_prints_reports(run, report, shown):
    assert shown in run(f"inspect {report} --lake {{dump}}")


@pytest.mark.parametrize(
    "report",
    [
        "keys --table search_feedback",
        "orphans --table search_feedback --column search_id",
        "all-keys --findings {out}/found",
    ],
)
def test_inspect_reads_foreign_keys_from_relations_table(run, report):
    assert "search_log" in run(
        f"inspect {report} --lake {{dump}} --relations {LAKE_RELATIONS}"
    )
