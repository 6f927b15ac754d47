"""What an existing lake holds: which snapshots are masked, clear, mixed, empty or missing.

No file records whether its run was masked, so every value of every maskable column is compared with the
column's token. Each snapshot is read once, and only its maskable columns. Nothing is written.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.operators.columns import resolve_names
from lakeload.operators.sink import snapshot_exists
from lakeload.plans import specs as S
from lakeload.plans.loads import read_table_snapshot


def _counts(spark: SparkSession, root: str, spec: S.TableSpec) -> DataFrame:
    long = lambda c: F.coalesce(c, F.lit(0)).cast("bigint")
    state, last = F.lit(None).cast("string"), F.lit(None).cast("timestamp")
    if not snapshot_exists(spark, root, spec.area, spec.table):
        rows = spark.range(1)
        count, masked, state = long(F.lit(0)), long(F.lit(0)), F.lit("missing")
        return rows.select(F.lit(spec.table_name).alias("TableName"), count.alias("row_count"), masked.alias("masked_values"), masked.alias("clear_values"), state.alias("state"), last.alias("last_run"))
    snapshot = read_table_snapshot(spark, root, spec)
    names = resolve_names(snapshot.columns, spec.mask)
    # A maskable column that the snapshot lacks has no masked values.
    hidden = [F.col(names[c]).cast("string").eqNullSafe(token).cast("int") for c, token in spec.mask.items() if names[c]]
    counted = snapshot.agg(F.count(F.lit(1)).alias("row_count"), long(F.sum(sum(hidden, F.lit(0)))).alias("masked_values"), F.max("JobRunDate").alias("last_run"))
    counted = counted.withColumn("clear_values", F.col("row_count") * len(spec.mask) - F.col("masked_values"))
    state = F.when(F.col("row_count") == 0, "empty").when(F.col("clear_values") == 0, "masked").when(F.col("masked_values") == 0, "clear").otherwise("mixed")
    return counted.select(F.lit(spec.table_name).alias("TableName"), "row_count", "masked_values", "clear_values", state.alias("state"), "last_run")


def audit_masks(spark: SparkSession, root: str) -> DataFrame:
    """One row per maskable table of the lake under ``root``: counts of masked and clear values, state and latest run."""
    return reduce(DataFrame.unionAll, [_counts(spark, root, spec) for spec in S.MASKABLE_TABLES])
