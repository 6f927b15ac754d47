"""Every version of each address, with the nights on which it was valid.

The nightly load keeps only the latest address. The history compares each night's table with the versions that still
hold: a version ends when a column changes or its key is missing, and what returns later starts a new one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.operators.columns import keep_columns
from lakeload.operators.sink import read_snapshot, snapshot_exists, write_snapshot
from lakeload.plans import specs as S
from lakeload.plans.bridge import A

HISTORY_TABLE = "DimAddressHistory"


def next_versions(history: DataFrame, tonight: DataFrame, night: dt.date) -> DataFrame:
    """``history`` after one more night. ``tonight`` has its columns but ``valid_from`` and ``valid_to``, and unique keys.

    The same table on the same night changes nothing. A version that began and ended on one night is not kept.
    """
    row = F.struct(*[F.col(c) for c in tonight.columns])
    # Only versions that still hold are joined; ended ones pass through.
    holding = history.where("valid_to IS NULL").select(A, row.alias("old"), F.col("valid_from").alias("since"))
    both = tonight.select(A, row.alias("new")).join(holding, A, "full")
    version = lambda values, since, until: F.struct(values.alias("row"), since.cast("date").alias("valid_from"), until.cast("date").alias("valid_to"))
    old, new, since = F.col("old"), F.col("new"), F.col("since")
    same = new.isNotNull() & new.eqNullSafe(old)
    ended = F.when(old.isNotNull() & ~same & (since < F.lit(night)), version(old, since, F.lit(night)))
    holds = F.when(new.isNotNull(), version(new, F.when(same, since).otherwise(F.lit(night)), F.lit(None)))
    versions = both.select(F.explode(F.array_compact(F.array(ended, holds))).alias("v")).select("v.row.*", "v.valid_from", "v.valid_to")
    return history.where("valid_to IS NOT NULL").unionByName(versions)


def update_address_history(spark: SparkSession, addresses: DataFrame, root: str, night: dt.date) -> DataFrame:
    """Bring the address history of the lake up to date with one night's address dimension and read it back."""
    tonight = keep_columns(addresses, S.ADDRESS.keep, S.ADDRESS.table_name)
    if snapshot_exists(spark, root, S.WAREHOUSE_AREA, HISTORY_TABLE):
        history = read_snapshot(spark, root, S.WAREHOUSE_AREA, HISTORY_TABLE)
    else:
        never = F.lit(None).cast("date")
        history = tonight.limit(0).withColumns({"valid_from": never, "valid_to": never})
    write_snapshot(next_versions(history, tonight, night), root, S.WAREHOUSE_AREA, HISTORY_TABLE, staged=True)
    return read_snapshot(spark, root, S.WAREHOUSE_AREA, HISTORY_TABLE)
