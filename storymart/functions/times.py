"""Timestamp helpers. Values are `timestamp_ntz` in UTC and do not depend on the session time zone."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import expr, to_date, trunc

ISO_FORMATS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

# Write JSON with ISO 8601 timestamps and explicit nulls.
JSON_OPTIONS = {**ISO_FORMATS, "ignoreNullFields": "false"}


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime. Jobs call this at startup to timestamp their output."""
    return datetime.now(UTC).replace(tzinfo=None)


def time_literal(timestamp: datetime) -> Column:
    """Return a `timestamp_ntz` literal. Timezone-aware datetimes are converted to UTC first."""
    if timestamp.tzinfo is not None:
        timestamp = timestamp.astimezone(UTC).replace(tzinfo=None)
    return expr(f"TIMESTAMP_NTZ '{timestamp.isoformat(sep=' ')}'")


def period_start(timestamp: Column | str, unit: str) -> Column:
    """Truncate `timestamp` to the start date of its day, week (Monday), month, quarter or year."""
    day = to_date(timestamp)
    return day if unit == "day" else trunc(day, unit)
