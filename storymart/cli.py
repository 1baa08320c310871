"""The command line for scheduled loads and one-off inspections. Every command is one call into the library."""

from __future__ import annotations

import os
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Mapping, Sequence
from dataclasses import fields
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from storymart.embeddings.encoders import Encoder, HashingEncoder, HttpEncoder
from storymart.embeddings.inputs import load_inputs, refresh_inputs
from storymart.embeddings.vectors import VECTORS, build_vector_index, sync_vector_index
from storymart.evaluation.benchmark import SAMPLE_SIZE, run_benchmark
from storymart.evaluation.runs import purge_runs, flag_expired_runs, get_run_history
from storymart.inspection import census, duplicates, keys, profiles, texts
from storymart.inspection.constraints import ForeignKey
from storymart.search.hybrid import (
    SearchSettings,
    build_search_index,
    refresh_search_index,
    write_suggestions,
)
from storymart.search.semantic import IndexedVectors, encode_tickets
from storymart.session import build_session
from storymart.sources import exports
from storymart.sources.database import Database, LiveTables, extract
from storymart.sources.ingest import ingest_dump
from storymart.sources.store import Store
from storymart.sources.tables import Lake
from storymart.warehouse.loads import (
    EMBEDDING_INPUTS,
    GROUPS,
    LOAD_MODES,
    NODES,
    load_warehouse,
)
from storymart.warehouse.tasks import SCOPE_START

MAX_DISPLAY_ROWS = 200

# The environment variables that hold the login for --database, which keeps it out of the process list.
CREDENTIAL_ENV_VARS = {"user": "STORYMART_DB_USER", "password": "STORYMART_DB_PASSWORD"}

Tables = Mapping[str, DataFrame]


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. A table that it returns is shown, or exported whole with `--csv` or `--json`."""
    args = _build_parser().parse_args(argv)
    result = args.run(SparkSession.getActiveSession() or build_session(), args)
    if not isinstance(result, DataFrame):
        print(result)
    elif args.csv or args.json:
        print(
            exports.write_csv(result, args.csv)
            if args.csv
            else exports.write_json(result, args.json)
        )
    else:
        result.show(args.rows, truncate=False)


def _ingest(spark: SparkSession, args: Namespace) -> DataFrame:
    """Land an ERP dump in the lake."""
    return census.row_census(ingest_dump(spark, args.dump, args.lake))


def _extract(spark: SparkSession, args: Namespace) -> DataFrame:
    """Copy tasks and assignee links from the ERP database, a JDBC URL, into the lake."""
    extract(spark, _create_database_source(args.database), args.lake, args.mode)
    return census.table_census(Lake(spark, args.lake))


def _load(spark: SparkSession, args: Namespace) -> str:
    """Load the warehouse and print the report as JSON."""
    lake = Lake(spark, args.lake)
    tasks = lake["project_task"]
    links = lake["project_task_user_rel"]
    options = {"since": args.since, "check_assignees": args.check_assignees}
    return load_warehouse(tasks, links, args.warehouse, args.mode, **options).to_json()


def _texts(spark: SparkSession, args: Namespace) -> str:
    """Compose the embedding texts that the warehouse lacks."""
    if args.all:
        load_inputs(spark, args.warehouse)
        return "Composed the texts of all groups"
    return f"Composed the texts of {refresh_inputs(spark, args.warehouse)} groups"


def _embed(spark: SparkSession, args: Namespace) -> str:
    """Drop outdated vectors and encode the texts that have none. A change of model needs --reencode."""
    warehouse = Store(spark, args.warehouse)
    index = Store(spark, args.vectors)
    if VECTORS in index:
        # A move or a delete rebuilds a group without a newer write date, so the load's own time decides.
        groups = warehouse.read(GROUPS).selectExpr(
            "group_id", "updated_at AS max_write_date"
        )
        sync_vector_index(groups, index.read(VECTORS), args.vectors)
    inputs = warehouse.read(EMBEDDING_INPUTS)
    encoder = _create_encoder(args.model, args.url)
    stored = build_vector_index(inputs, encoder, args.vectors, reencode=args.reencode)
    return f"The index holds {stored.count()} vectors"


def _benchmark(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compare embedding models and store the run."""
    inputs = Store(spark, args.warehouse).read(EMBEDDING_INPUTS)
    models = {model: _create_encoder(model, args.url) for model in args.models}
    return run_benchmark(
        inputs, models, args.runs, args.sample_size, args.notes
    ).orderBy("model_id")


def _runs(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the stored benchmark runs, after purging old ones if asked to."""
    store = Store(spark, args.runs)
    if args.keep_days is not None:
        purge_runs(store, flag_expired_runs(store, args.keep_days).filter("expired"))
    return get_run_history(store).orderBy("rank_no")


def _index(spark: SparkSession, args: Namespace) -> str:
    """Build the word index that search reads."""
    warehouse = Store(spark, args.warehouse)
    index = build_search_index(
        warehouse.read(GROUPS), warehouse.read(NODES), args.index
    )
    return f"The index holds {index.notes['n_groups']} groups"


def _refresh(spark: SparkSession, args: Namespace) -> str:
    """Reindex the groups that loads have changed, in a folder that holds both the word index and the vectors."""
    changed = refresh_search_index(
        Store(spark, args.warehouse), args.index, _create_encoder(args.model, args.url)
    )
    return f"Reindexed {changed.count()} groups"


def _cells(spark: SparkSession, args: Namespace) -> str:
    """Store an approximate index of the vectors, tuned on the lake's tickets, for search --cells."""
    tickets, vectors = _load_tickets_and_vectors(spark, args)
    indexed = IndexedVectors.build(
        vectors, tickets, args.list_size, recall=args.recall, probes=args.probes
    )
    indexed.save(Store(spark, args.cells))
    return ", ".join(
        f"{name}: {probes} of {len(index.sizes)} cells"
        for name, index, probes in indexed.indexes
    )


def _search(spark: SparkSession, args: Namespace) -> DataFrame:
    """Store suggestions for all tickets of the lake. With --model, the tickets are encoded anew."""
    tickets, vectors = _load_tickets_and_vectors(spark, args)
    settings = SearchSettings(
        **{
            setting.name: getattr(args, setting.name)
            for setting in fields(SearchSettings)
        }
    )
    if args.cells:
        vectors = IndexedVectors.load(Store(spark, args.cells))
    return write_suggestions(
        tickets, Store(spark, args.index), vectors, args.suggestions, settings
    )


def _load_tickets_and_vectors(
    spark: SparkSession, args: Namespace
) -> tuple[DataFrame, DataFrame]:
    lake = Lake(spark, args.lake)
    tickets = lake["helpdesk_ticket"]
    if args.model:
        tickets = encode_tickets(tickets, _create_encoder(args.model, args.url))
    return tickets, (
        Store(spark, args.vectors).read(VECTORS)
        if args.vectors
        else lake["group_vector"]
    )


def _create_database_source(url: str) -> Database:
    return Database(
        url,
        {
            option: os.environ[name]
            for option, name in CREDENTIAL_ENV_VARS.items()
            if name in os.environ
        },
    )


def _tables(spark: SparkSession, args: Namespace) -> Tables:
    if bool(args.lake) == bool(args.database):
        raise SystemExit("Name either --lake or --database")
    return (
        Lake(spark, args.lake)
        if args.lake
        else LiveTables(spark, _create_database_source(args.database), args.schema)
    )


def _load_foreign_keys(args: Namespace) -> Sequence[ForeignKey]:
    if args.relations is None:
        return keys.ERP_FOREIGN_KEYS
    reader = SparkSession.active().read
    path = args.relations
    return keys.read_foreign_keys(
        reader.csv(path, header=True) if path.endswith(".csv") else reader.parquet(path)
    )


def _create_encoder(model: str, url: str | None) -> Encoder:
    if model.startswith("hashing-"):
        return HashingEncoder(int(model.removeprefix("hashing-")))
    if url is None:
        raise SystemExit(
            f"Model '{model}' needs --url; the offline models are named like 'hashing-64'"
        )
    return HttpEncoder(url, model)


def _resolve_row_locator(args: Namespace) -> str:
    return args.locator or (
        duplicates.ROW_LOCATOR if args.lake else "to_json(struct(*))"
    )


def _orphans(lake: Tables, args: Namespace) -> DataFrame:
    if args.ref_table:
        return keys.find_orphans(
            lake[args.table],
            args.column,
            lake[args.ref_table],
            args.ref_column,
            args.sample,
        )
    return keys.declared_orphans(
        lake, args.table, args.column, args.sample, keys=_load_foreign_keys(args)
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="storymart", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")
    switch = {"action": "store_true"}

    def number(default: float) -> dict:
        return {
            "type": type(default),
            "default": default,
            "help": f"default: {default}",
        }

    def add(
        group, name: str, summary: str, run: Callable, *required: str, **optional: dict
    ) -> None:
        command = group.add_parser(name, help=summary, description=summary)
        for option in required:
            command.add_argument(f"--{option}", required=True)
        for option, spec in optional.items():
            command.add_argument(f"--{option.replace('_', '-')}", **spec)
        command.add_argument(
            "--rows",
            type=int,
            default=MAX_DISPLAY_ROWS,
            help=f"rows to show; default: {MAX_DISPLAY_ROWS}",
        )
        export = command.add_mutually_exclusive_group()
        for form in ("csv", "json"):
            export.add_argument(
                f"--{form}",
                metavar="FOLDER",
                help=f"export the resulting table as {form.upper()}",
            )
        command.set_defaults(run=run)

    def job(run: Callable, *required: str, **optional: dict) -> None:
        add(commands, run.__name__.lstrip("_"), run.__doc__, run, *required, **optional)

    job(_ingest, "dump", "lake")
    since = {"type": datetime.fromisoformat, "default": SCOPE_START}
    mode = {"choices": LOAD_MODES, "default": "full"}
    job(_extract, "database", "lake", mode=mode)
    job(_load, "lake", "warehouse", mode=mode, since=since, check_assignees=switch)
    job(_texts, "warehouse", all=switch)
    job(_embed, "warehouse", "vectors", "model", url={}, reencode=switch)
    models = {"nargs": "+", "required": True}
    job(
        _benchmark,
        "warehouse",
        "runs",
        models=models,
        url={},
        sample_size=number(SAMPLE_SIZE),
        notes={},
    )
    job(_runs, "runs", keep_days={"type": int})
    job(_index, "warehouse", "index")
    funnel = {
        setting.name: number(setting.default) for setting in fields(SearchSettings)
    }
    job(_refresh, "warehouse", "index", "model", url={})
    encoding = {"vectors": {}, "model": {}, "url": {}}
    job(
        _cells,
        "lake",
        "cells",
        recall=number(0.96),
        probes={"type": int},
        list_size=funnel["list_size"],
        **encoding,
    )
    job(_search, "lake", "index", "suggestions", cells={}, **encoding, **funnel)

    reports = commands.add_parser("inspect", help="Read-only reports.").add_subparsers(
        required=True, metavar="report"
    )

    source = {
        "lake": {},
        "database": {"help": "a JDBC URL, in place of --lake"},
        "schema": {"default": "public"},
    }
    relations = {
        "help": "a Parquet or .csv table of declared keys; default: those of the task tables"
    }

    def report(
        name: str,
        summary: str,
        build: Callable[[Tables, Namespace], DataFrame],
        *required,
        **optional,
    ) -> None:
        add(
            reports,
            name,
            summary,
            lambda spark, a: build(_tables(spark, a), a),
            *required,
            **source,
            **optional,
        )

    listing = {"like": {"default": "%"}, "limit": number(50)}
    report(
        "tables",
        "Tables by row count.",
        lambda lake, a: census.table_census(
            lake, a.like, a.with_size, a.non_empty, a.limit
        ),
        with_size=switch,
        non_empty=switch,
        **listing,
    )
    report(
        "columns",
        "A table's columns with null shares and distinct values.",
        lambda lake, a: census.column_census(lake[a.table], a.only_used),
        "table",
        only_used=switch,
    )
    report(
        "keys",
        "A table's declared foreign keys with their dangling rows.",
        lambda lake, a: keys.describe_foreign_keys(
            lake, a.table, a.direction, _load_foreign_keys(a)
        ),
        "table",
        direction={"choices": keys.DIRECTIONS, "default": "both"},
        relations=relations,
    )
    report(
        "all-keys",
        "Every declared key's dangling rows, counted, and stored whole under --findings.",
        lambda lake, a: keys.audit_foreign_keys(
            lake, _load_foreign_keys(a), a.findings
        ),
        "findings",
        relations=relations,
    )
    report(
        "summary",
        "Nulls, distinct values and the commonest value or the time range of every column.",
        lambda lake, a: census.column_summaries(lake, a.like).orderBy(
            "table_name", "ord"
        ),
        like=listing["like"],
    )
    report(
        "models",
        "ERP models with their modules and tables.",
        lambda lake, a: census.model_map(lake, a.like, a.limit),
        **listing,
    )
    report(
        "nulls",
        "The null share of every column.",
        lambda lake, a: profiles.profile_nulls(lake[a.table], a.threshold),
        "table",
        threshold=number(0.0),
    )
    report(
        "duplicates",
        "The most repeated values of one or more columns.",
        lambda lake, a: duplicates.find_duplicates(
            lake[a.table], a.by, _resolve_row_locator(a), a.min_count, a.limit
        ),
        "table",
        by={"nargs": "+", "required": True},
        locator={
            "help": "SQL that identifies a row; default: its file position, or in a database the row itself"
        },
        min_count=number(2),
        limit=number(50),
    )
    report(
        "orphans",
        "Rows whose column points at nothing; the target comes from the declared keys unless it is named.",
        _orphans,
        "table",
        "column",
        ref_table={},
        ref_column={"default": "id"},
        sample=number(10),
        relations=relations,
    )
    report(
        "column",
        "A column's totals and commonest values.",
        lambda lake, a: profiles.profile_columns(lake[a.table], [a.column], a.top_n),
        "table",
        "column",
        top_n=number(10),
    )
    report(
        "text",
        "Empties, story wording and lengths of a text column.",
        lambda lake, a: texts.profile_text(lake[a.table], a.column),
        "table",
        "column",
    )
    report(
        "dates",
        "A date column's range and latest periods.",
        lambda lake, a: profiles.profile_dates(
            lake[a.table], a.column, [a.bucket], a.limit
        ).orderBy("rank_no"),
        "table",
        "column",
        bucket={"choices": profiles.DATE_UNITS, "default": "month"},
        limit=number(60),
    )
    return parser
