"""CSV and JSON Lines exports that support round-trip reads.

Each export is written in parallel to a new versioned directory under its target, and supersedes the previous
export only once it is complete. A failed export therefore leaves the last successful one intact.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, to_json
from pyspark.sql.types import ArrayType, MapType, StringType, StructField, StructType

from storymart.functions.sql import quoted
from storymart.functions.times import ISO_FORMATS, JSON_OPTIONS
from storymart.sources.files import Folder

# RFC 4180 quoting, with whitespace preserved and nulls as empty fields.
CSV_OPTIONS = {
    **ISO_FORMATS,
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


def write_csv(df: DataFrame, target: str) -> str:
    """Export `df` as CSV with a header and return the output path. Nested values are serialized as JSON.

    CSV cannot distinguish an empty string from a null, so both read back as null.
    """
    serialized_df = df.withColumns(
        {
            f.name: to_json(quoted(f.name), JSON_OPTIONS)
            for f in df.schema
            if _is_nested(f)
        }
    )
    export_path = _get_next_export_path(df.sparkSession, target)
    serialized_df.write.options(
        **CSV_OPTIONS, **SUCCESS_MARKER_OPTIONS, emptyValue=""
    ).csv(export_path)
    return export_path


def read_csv(spark: SparkSession, target: str, schema: StructType) -> DataFrame:
    """Read the latest CSV export under `target`, failing on a header mismatch or a malformed row."""
    csv_schema = StructType(
        [
            StructField(f.name, StringType() if _is_nested(f) else f.dataType)
            for f in schema
        ]
    )
    reader = spark.read.schema(csv_schema).options(
        **CSV_OPTIONS, multiLine=True, enforceSchema=False, mode="FAILFAST"
    )
    nested_columns = {
        f.name: from_json(quoted(f.name), f.dataType, ISO_FORMATS)
        for f in schema
        if _is_nested(f)
    }
    return reader.csv(find_latest_export(spark, target)).withColumns(nested_columns)


def write_json(df: DataFrame, target: str) -> str:
    """Export `df` as JSON Lines, including null fields, and return the output path."""
    export_path = _get_next_export_path(df.sparkSession, target)
    df.write.options(**JSON_OPTIONS, **SUCCESS_MARKER_OPTIONS).json(export_path)
    return export_path


def read_json(spark: SparkSession, target: str, schema: StructType) -> DataFrame:
    """Read the latest JSON export under `target`, failing on a malformed record."""
    return (
        spark.read.schema(schema)
        .options(**ISO_FORMATS, mode="FAILFAST")
        .json(find_latest_export(spark, target))
    )


def find_latest_export(spark: SparkSession, target: str) -> str:
    """Return the path of the latest complete export under `target`."""
    for version in reversed(_list_export_versions(spark, target)):
        if "_SUCCESS" in Folder(spark, _get_export_path(target, version)).names():
            return _get_export_path(target, version)
    raise FileNotFoundError(f"{target} holds no complete export")


def _is_nested(field: StructField) -> bool:
    return isinstance(field.dataType, ArrayType | MapType | StructType)


def _list_export_versions(spark: SparkSession, target: str) -> list[int]:
    matches = (
        re.fullmatch(r"export-(\d+)", name) for name in Folder(spark, target).names()
    )
    return sorted(int(match[1]) for match in matches if match)


def _get_export_path(target: str, version: int) -> str:
    return f"{target}/export-{version:06}"


def _get_next_export_path(spark: SparkSession, target: str) -> str:
    return _get_export_path(
        target, max(_list_export_versions(spark, target), default=0) + 1
    )
