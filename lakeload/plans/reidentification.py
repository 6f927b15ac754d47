"""Which pairs of clear attributes single people out in the masked demographic snapshot.

All pairs are grouped in one scan by grouping sets, and groups are combined on the map side before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.plans import specs as S
from lakeload.plans.nightly import load_demographic_masked

CLEAR_ATTRIBUTES = tuple(c for c in S.DEMOGRAPHIC_COLUMNS if c not in S.DEMOGRAPHIC_MASKED)


def pair_uniqueness(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """For each pair of ``columns`` the groups of rows that agree in both, how many rows are alone, and the largest group.

    Nulls are equal to each other. A table without rows gives zeros.
    """
    pairs = list(combinations(columns, 2))
    # Spark numbers a grouping set by one bit per column, set where the column is not grouped.
    number = lambda pair: sum(1 << (len(columns) - 1 - i) for i, c in enumerate(columns) if c not in pair)
    groups = rows.groupingSets([[F.col(c) for c in pair] for pair in pairs], *map(F.col, columns)).agg(F.count(F.lit(1)).alias("n"), F.grouping_id().alias("pair"))
    found = groups.groupBy("pair").agg(F.count(F.lit(1)).alias("groups"), F.count_if(F.col("n") == 1).alias("alone"), F.max("n").alias("largest"))
    names = rows.sparkSession.createDataFrame([(number(p), *p) for p in pairs], "pair bigint, column_a string, column_b string")
    count = lambda c: F.coalesce(c, F.lit(0)).cast("bigint")
    return names.join(found, "pair", "left").select(
        "column_a", "column_b", count("groups").alias("group_count"), count("alone").alias("unique_rows"), count("largest").alias("largest_group")
    )


def masked_demographic_reidentification(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Load the demographics masked, then measure every pair of attributes that stay clear."""
    return pair_uniqueness(load_demographic_masked(spark, source_dir, root), CLEAR_ATTRIBUTES)


MASKED_DEMOGRAPHIC_REIDENTIFICATION_SQL = "\nUNION ALL ".join(
    f"""SELECT '{a}' AS column_a, '{b}' AS column_b, count(*) AS group_count, count(*) FILTER (n = 1) AS unique_rows, coalesce(max(n), 0) AS largest_group
FROM (SELECT count(*) AS n FROM dim_constituent_demographic GROUP BY "{a}", "{b}")"""
    for a, b in combinations(CLEAR_ATTRIBUTES, 2)
)
