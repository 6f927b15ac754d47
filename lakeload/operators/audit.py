"""Audit columns stamped on every row of a snapshot."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Names and order of the audit columns appended to every lake table.
AUDIT_COLUMNS = ("JobName", "JobRunDate", "TableName")

RunTimestamp = _dt.datetime | str | Column | None


def run_timestamp(value: RunTimestamp = None) -> Column:
    """The run timestamp as a constant ``timestamp`` column.

    ``None`` takes the current time, once: resolve it once per job and pass the
    returned Column to every table so that all of them get the same instant. A timezone-aware datetime is an exact
    instant; a naive one is read as UTC. A string is parsed in the session time
    zone, like a SQL ``TIMESTAMP`` literal. A Column is cast to ``timestamp``.
    """
    if value is None:
        value = _dt.datetime.now(_dt.timezone.utc)
    if isinstance(value, Column):
        return value.cast("timestamp")
    if isinstance(value, str):
        return F.to_timestamp(F.lit(value))
    if value.tzinfo is None:
        value = value.replace(tzinfo=_dt.timezone.utc)
    return F.lit(value).cast("timestamp")


def add_audit(df: DataFrame, job_name: str, table_name: str, run_ts: RunTimestamp | Column) -> DataFrame:
    """Append ``JobName``, ``JobRunDate`` and ``TableName``, in that order."""
    ts = run_ts if isinstance(run_ts, Column) else run_timestamp(run_ts)
    return df.withColumns(
        {
            "JobName": F.lit(job_name),
            "JobRunDate": ts.cast("timestamp"),
            "TableName": F.lit(table_name),
        }
    )
