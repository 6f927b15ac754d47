"""Bringing a snapshot up to date from a source, with a report of what changed.

Rows are compared by key and row version alone, so the comparison reads three narrow columns of each side. The
snapshot is then written whole from the source, and unchanged rows keep the run date of the night that brought them.
The refreshed snapshot is staged, because it reads the snapshot that it replaces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.operators.audit import RunTimestamp, run_timestamp
from lakeload.operators.sink import snapshot_exists, write_snapshot
from lakeload.plans import specs as S
from lakeload.plans.loads import build_load, read_table_snapshot, shared_folder

RUN_DATE = "JobRunDate"


def refresh_snapshot(
    spark: SparkSession, source: DataFrame, spec: S.TableSpec, root: str, key: str, version: str, mask: object = "false", run_ts: RunTimestamp = None
) -> DataFrame:
    """Refresh one table of the lake and return a row ``(key, change)`` for every key that isn't unchanged.

    ``key`` is unique and never null on both sides. A key is ``inserted``, ``deleted``, or ``updated`` if its
    ``version`` differs. Without changes nothing is written, so a second run returns no rows and changes nothing. A
    table without a snapshot is loaded whole.
    """
    shared_folder(spark)
    fresh = build_load(source, spec, mask, run_timestamp(run_ts))
    if not snapshot_exists(spark, root, spec.area, spec.table):
        write_snapshot(fresh, root, spec.area, spec.table, staged=True)
        return read_table_snapshot(spark, root, spec).select(key, F.lit("inserted").alias("change"))
    before = read_table_snapshot(spark, root, spec).select(key, F.struct(F.col(version).alias("version"), RUN_DATE).alias("before"))
    now = fresh.select(key, F.struct(F.col(version).alias("version")).alias("now"))
    change = (
        F.when(F.col("before").isNull(), "inserted")
        .when(F.col("now").isNull(), "deleted")
        .when(~F.col("before.version").eqNullSafe(F.col("now.version")), "updated")
    )
    # Kept apart from the snapshot, which is about to be replaced.
    compared = now.join(before, key, "full").select(key, change.alias("change"), F.col(f"before.{RUN_DATE}").alias("_since")).checkpoint()
    changed = compared.where("change IS NOT NULL").select(key, "change")
    if not changed.isEmpty():
        since = compared.where("change IS NULL").select(key, "_since")
        merged = fresh.join(since, key, "left").withColumn(RUN_DATE, F.coalesce("_since", RUN_DATE)).select(fresh.columns)
        write_snapshot(merged, root, spec.area, spec.table, staged=True)
    return changed


def refresh_emails(spark: SparkSession, emails: DataFrame, root: str, mask: object = "false", run_ts: RunTimestamp = None) -> DataFrame:
    """Refresh the email dimension in the lake from tonight's rows."""
    return refresh_snapshot(spark, emails, S.EMAIL, root, "EmailAddressSK", "maxrowversion", mask, run_ts)
