"""Joins and groupings that stay balanced when one key holds a large share of the rows.

Adaptive execution splits a skewed partition of a sort-merge join only when both
sides are shuffled for that join. A join against an aggregate on the same key (one row per
key, the usual lookup) reuses the aggregate's partitioning instead, so a hot key
would reach one task whole. :func:`lookup_join` keeps such joins splittable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Buckets a group is split into before its members are linked to its centre.
SALT_BUCKETS = 256


def lookup_join(big: DataFrame, lookup: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """Join ``big`` with ``lookup`` (at most one row per key) so that a hot key can be split.

    The join compares the key wrapped in a struct. The aggregate behind ``lookup`` is
    not partitioned by that value, so Spark shuffles both sides for this join, and
    adaptive execution can cut a partition with a hot key into several tasks, or
    broadcast a lookup that turns out to be small. The price is a second shuffle of
    one row per key. ``how`` is ``inner`` or ``left``.

    A null key matches nothing. A left join keeps such rows and spreads them by a hash of
    their other columns, so ``big`` is computed once and many null keys meet in no one task.
    """
    if how not in ("inner", "left"):
        raise ValueError("lookup_join supports inner and left joins")
    spread = F.lit(0)
    if how == "inner":
        big = big.where(F.col(key).isNotNull())
    else:
        spread = F.when(F.col(key).isNull(), salt(F.struct(*big.columns))).otherwise(spread)
    left = big.withColumn("_key", F.struct(F.col(key).alias("value"), spread.alias("spread")))
    known = lookup.where(F.col(key).isNotNull())
    right = known.withColumn("_key", F.struct(F.col(key).alias("value"), F.lit(0).alias("spread"))).drop(key)
    return left.join(right, "_key", how).drop("_key")


def salt(col: Column | str, buckets: int = SALT_BUCKETS) -> Column:
    """A bucket number in ``[0, buckets)`` from a hash of the column."""
    c = F.col(col) if isinstance(col, str) else col
    return F.pmod(F.xxhash64(c), F.lit(buckets)).cast("int")
