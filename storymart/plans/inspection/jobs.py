"""Data quality audit and profiling jobs for the data lake."""

from __future__ import annotations

from pathlib import Path

from pyarrow import csv
from pyspark.sql import DataFrame, SparkSession

from storymart.embeddings.texts import EMBEDDING_TYPES
from storymart.functions.times import period_start
from storymart.inspection import census, duplicates, keys, profiles, texts
from storymart.inspection.constraints import (
    Check,
    ForeignKey,
    NotNull,
    Unique,
    audit_constraints,
)
from storymart.plans import inputs
from storymart.runtime import new_scratch_path
from storymart.sources.schemas import LAKE_SCHEMAS
from storymart.sources.tables import read_table, scan_table, scan_tables
from storymart.warehouse.tables import PROGRESS_LIMIT
from storymart.warehouse.tasks import in_scope

LAKE_RELATIONS = Path(__file__).with_name("lake_relations.csv")

LAKE_RULES = (
    Unique("project_task", ("id",)),
    NotNull("project_task", "create_date"),
    Check("project_task", f"progress BETWEEN -{PROGRESS_LIMIT} AND {PROGRESS_LIMIT}"),
    Unique("project_task_user_rel", ("task_id", "user_id")),
    NotNull("project_task_user_rel", "user_id"),
    ForeignKey("project_task_user_rel", ("task_id",), "project_task", ("id",)),
    Unique("group_vector", ("group_id", "embedding_type")),
    ForeignKey("group_vector", ("group_id",), "project_task", ("id",)),
    Check("group_vector", f"embedding_type IN {EMBEDDING_TYPES}"),
    Unique("embedding_trial", ("run_id", "model_id", "group_id")),
    NotNull("embedding_trial", "vector_1"),
)


def table_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the lake tables with row counts and sizes, largest first."""
    return census.table_census(
        _read_tables(spark, data_dir, *LAKE_SCHEMAS), with_size=True
    )


def column_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the populated task columns with data type, null rate and approximate distinct count."""
    return census.column_census(
        scan_table(spark, data_dir, "project_task"), only_used=True
    )


def lake_profile_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact null and distinct counts for every column in the lake."""
    return census.profile_sweep(scan_tables(spark, data_dir, LAKE_SCHEMAS))


def model_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map ERP models to their labels, modules and lake tables."""
    return census.model_map(_read_tables(spark, data_dir, *LAKE_SCHEMAS))


def foreign_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the task table's declared inbound and outbound foreign keys with their orphan row counts."""
    lake_tables = _read_tables(
        spark,
        data_dir,
        "project_task",
        "project_task_user_rel",
        "res_partner",
        "helpdesk_ticket",
    )
    return keys.describe_foreign_keys(lake_tables, "project_task")


def lake_key_audit(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    relations: DataFrame | None = None,
) -> DataFrame:
    """Count the orphans for each foreign key in `relations` (default: `LAKE_RELATIONS`) and store their full rows."""
    relations = (
        spark.createDataFrame(csv.read_csv(LAKE_RELATIONS))
        if relations is None
        else relations
    )
    lake_tables = _read_tables(spark, data_dir, *LAKE_SCHEMAS)
    return keys.audit_foreign_keys(
        lake_tables,
        keys.read_foreign_keys(relations),
        output or new_scratch_path(spark, "key_findings"),
    )


def orphan_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten tasks whose parent does not exist, with the total orphan count."""
    tasks = inputs.tasks(spark, data_dir)
    return keys.find_orphans(tasks, "parent_id", tasks, "id", key=["id"])


def declared_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first twenty tasks whose customer is missing from the table referenced by the declared foreign key."""
    lake_tables = _read_tables(spark, data_dir, "project_task", "res_partner")
    return keys.declared_orphans(
        lake_tables, "project_task", "partner_id", sample=20, key=["id"]
    )


def external_id_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the external IDs that reference a missing record, per model."""
    targets = {
        "project.task": inputs.tasks(spark, data_dir),
        "ir.model": read_table(spark, data_dir, "ir_model"),
    }
    return keys.count_external_id_orphans(
        read_table(spark, data_dir, "ir_model_data"), targets
    )


def constraint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the violations of each constraint in `LAKE_RULES`."""
    lake_tables = _read_tables(spark, data_dir, *{rule.table for rule in LAKE_RULES})
    return audit_constraints(lake_tables, LAKE_RULES).select(
        "table_name", "rule_kind", "n_violations"
    )


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the null rate of every task column."""
    return profiles.profile_nulls(scan_table(spark, data_dir, "project_task"))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent task states, stages and customers."""
    return profiles.profile_columns(
        inputs.tasks(spark, data_dir), ["state", "stage_id", "partner_id"]
    )


def date_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile task creation dates by day, week, month, quarter and year."""
    return profiles.profile_dates(
        inputs.tasks(spark, data_dir), "create_date", profiles.DATE_UNITS
    )


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which projects, customers, owners and parents account for at least 1% of tasks."""
    columns = ["project_id", "partner_id", "owner_id", "parent_id"]
    return profiles.estimate_frequent_values(inputs.tasks(spark, data_dir), columns)


def text_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each task description stripped of markup, with its empty-text and content flags."""
    return texts.text_flags(
        inputs.tasks(spark, data_dir), "description", keep=["id"]
    ).drop("is_null")


def text_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the quality of all task descriptions in a single row."""
    return texts.profile_text(inputs.tasks(spark, data_dir), "description")


def project_text_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile in-scope task descriptions per project to check whether they are suitable for indexing."""
    return texts.profile_text(
        inputs.tasks(spark, data_dir).filter(in_scope()),
        "description",
        by=["project_id"],
    )


def approx_text_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate description lengths by task creation month."""
    tasks_with_month = inputs.tasks(spark, data_dir).withColumn(
        "month_start", period_start("create_date", "month")
    )
    return texts.estimate_text_lengths(
        tasks_with_month, "description", by=["month_start"]
    )


def duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequently duplicated customer VAT numbers."""
    duplicates_df = duplicates.find_duplicates(
        read_table(spark, data_dir, "res_partner"), ["vat"], locator="id"
    )
    return duplicates_df.withColumnRenamed("sample", "sample_ids")


def duplicate_link_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all duplicate assignee links with the file positions of their rows."""
    duplicates_df = duplicates.find_duplicates(
        inputs.links(spark, data_dir), ["task_id", "user_id"], limit=None
    )
    return duplicates_df.selectExpr(
        "task_id",
        "user_id",
        "n",
        "size(sample) AS n_locators",
        "sample AS row_locators",
    )


def normalized_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate customers by normalized name and email."""
    partners = read_table(spark, data_dir, "res_partner")
    duplicates_df = duplicates.find_normalized_duplicates(
        partners, ["name", "email"], locator="id"
    )
    return duplicates_df.withColumnRenamed("sample", "sample_ids")


def partner_duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers connected by shared VAT numbers or emails."""
    return duplicates.find_duplicate_clusters(
        read_table(spark, data_dir, "res_partner"), ["vat", "email"]
    )


def _read_tables(
    spark: SparkSession, data_dir: str, *table_names: str
) -> dict[str, DataFrame]:
    return {name: read_table(spark, data_dir, name) for name in table_names}
