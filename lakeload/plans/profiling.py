"""Column profiles of the source tables, taken before each nightly load.

A profile is one pass per table. The exact profile shuffles each distinct value of
each column once per task; the approximate one keeps a HyperLogLog++ sketch per column
instead, which is the one to run on every load at full size.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable
from functools import reduce
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DoubleType, FloatType, TimestampType

from lakeload.functions.text import value_as_text
from lakeload.plans import tables as T
from lakeload.plans.specs import DEMOGRAPHIC_MASKED

# Relative standard deviation of the distinct-count sketch: 1% keeps estimates
# well inside a 5% error band (five standard deviations).
APPROX_RSD = 0.01
# Accuracy of the quantile sketch: rank error at most 1/10000 of the rows.
QUANTILE_ACCURACY = 10000


def _one_zero(df: DataFrame, c: str) -> Column:
    """The column with -0.0 stored as 0.0, since the two are equal."""
    if isinstance(df.schema[c].dataType, (DoubleType, FloatType)):
        return F.when(df[c] == 0, F.lit(0.0)).otherwise(df[c])
    return df[c]


def _exact(df: DataFrame, c: str) -> Column:
    """The column's value as text, equal only for equal values; null for null."""
    kind = df.schema[c].dataType
    if isinstance(kind, BinaryType):
        return F.hex(df[c])
    if isinstance(kind, TimestampType):
        return F.unix_micros(df[c]).cast("string")  # local times repeat when clocks go back
    return _one_zero(df, c).cast("string")


def _hashed(df: DataFrame, c: str) -> Column:
    """A 64-bit hash of the column's value, null for null."""
    return F.when(df[c].isNotNull(), F.xxhash64(_one_zero(df, c)))


def _long(df: DataFrame, value: Callable[[DataFrame, str], Column]) -> tuple[DataFrame, DataFrame]:
    """The table as ``(_key, _value)`` rows, one per row and column, and its list of ``(_key, column_name)``.

    A profile starts from the list, so that the columns of an empty table get their rows too.
    """
    names = {f"_c{i}": c for i, c in enumerate(df.columns)}
    cells = df.select(*[value(df, c).alias(k) for k, c in names.items()]).unpivot([], list(names), "_key", "_value")
    return cells, df.sparkSession.createDataFrame(list(names.items()), "_key string, column_name string")


def column_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Rows, nulls and exact distinct non-null values of every column (of a simple type) of one table.

    Cells are grouped by column and value, which Spark combines before the shuffle, then by column.
    """
    cells, columns = _long(df, _exact)
    values = cells.groupBy("_key", "_value").agg(F.count(F.lit(1)).alias("n"))
    per = values.groupBy("_key").agg(
        F.sum("n").alias("row_count"),
        F.sum(F.when(F.col("_value").isNull(), F.col("n"))).alias("null_count"),
        F.count("_value").alias("distinct_count"),
    )
    counts = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("row_count", "null_count", "distinct_count")]
    return columns.join(per, "_key", "left").select(F.lit(table_name).alias("table_name"), "column_name", *counts)


def approx_profile(df: DataFrame, table_name: str, rsd: float = APPROX_RSD) -> DataFrame:
    """Exact rows and sketched distinct non-null values of every column, in one pass.

    The table is turned into (column, value hash) pairs and grouped by column, so
    each task keeps one sketch per column; a single wide row of sketches would make
    the generated code grow with the column count.
    """
    cells, columns = _long(df, _hashed)
    per = cells.groupBy("_key").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.approx_count_distinct("_value", rsd).cast("double").alias("approx_distinct"),
    )
    return columns.join(per, "_key", "left").select(
        F.lit(table_name).alias("table_name"),
        "column_name",
        F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"),
        F.coalesce("approx_distinct", F.lit(0.0)).alias("approx_distinct"),
    )


def source_column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact per-column row, null and distinct counts for the eight source tables."""
    parts = [column_profile(T.read(spark, source_dir, name), name) for name in T.SOURCE_TABLES]
    return reduce(DataFrame.unionAll, parts)


SOURCE_COLUMN_PROFILE_SQL = (Path(__file__).parent / "source_column_profile.sql").read_text()


def approx_column_cardinality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sketched distinct counts for every column of the eight source tables."""
    parts = [approx_profile(T.read(spark, source_dir, name), name) for name in T.SOURCE_TABLES]
    return reduce(DataFrame.unionAll, parts)


# The demographic measures whose quartiles set segment thresholds.
QUANTILE_COLUMNS = ("Age", "IncomeIqPlus", "HomeToIncomeRatio")
QUARTILES = (0.25, 0.5, 0.75)


def quantiles(df: DataFrame, columns=QUANTILE_COLUMNS, probs=QUARTILES, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Sketched quantiles of numeric columns (each a value that occurs), with exact non-null counts."""
    aggs = []
    for i, c in enumerate(columns):
        aggs += [
            F.percentile_approx(F.col(c).cast("double"), list(probs), accuracy).alias(f"_q{i}"),
            F.count(c).alias(f"_n{i}"),
        ]
    wide = df.agg(*aggs)
    structs = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.lit(float(p)).alias("q"),
            F.col(f"_q{i}")[j].alias("value"),
            F.col(f"_n{i}").alias("value_count"),
        )
        for i, c in enumerate(columns)
        for j, p in enumerate(probs)
    ]
    return wide.select(F.inline(F.array(*structs)))


def demographic_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate quartiles of age, income index and home-to-income ratio."""
    return quantiles(T.read(spark, source_dir, T.DEMOGRAPHICS))


def value_frequencies(df: DataFrame, columns=DEMOGRAPHIC_MASKED) -> DataFrame:
    """Rows per stored value (as text, null its own value) of each column, and their share of all rows."""
    total = df.agg(F.count(F.lit(1))).scalar()
    texts = df.select(*[value_as_text(c).alias(c) for c in columns])
    long = texts.unpivot([], list(columns), "column_name", "value")
    return long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("row_count")).select(
        "column_name", "value", "row_count", (F.col("row_count") / total).cast("double").alias("share")
    )


def demographic_value_frequencies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Frequency of every value of the eight maskable demographic attributes."""
    return value_frequencies(T.read(spark, source_dir, T.DEMOGRAPHICS))


DEMOGRAPHIC_VALUE_FREQUENCIES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, count(*) AS row_count, "
    f"count(*) / (SELECT count(*) FROM dim_constituent_demographic)::DOUBLE AS share "
    f"FROM dim_constituent_demographic GROUP BY 2"
    for c in DEMOGRAPHIC_MASKED
)


# The placeholder day (UTC) some source rows carry instead of a real modification time.
SENTINEL_START = _dt.datetime(1900, 1, 1, tzinfo=_dt.timezone.utc)
SENTINEL_END = _dt.datetime(1900, 1, 2, tzinfo=_dt.timezone.utc)


def modified_date_profile(df: DataFrame, table_name: str, column: str = "ETLModifiedDate") -> DataFrame:
    """Rows, missing and placeholder modification times, and the range of the real ones."""
    ts = F.col(column)
    # The placeholder day in UTC, compared as instants so the session time zone does not matter.
    sentinel = (ts >= F.lit(SENTINEL_START)) & (ts < F.lit(SENTINEL_END))
    real = F.when(ts.isNotNull() & ~sentinel, ts)
    return df.agg(
        F.lit(table_name).alias("table_name"),
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(ts.isNull()).alias("null_count"),
        F.count_if(sentinel).alias("sentinel_count"),
        F.min(real).alias("first_modified"),
        F.max(real).alias("last_modified"),
    )


def source_modified_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Modification-time profile of every source table that records one, checked before a load."""
    parts = []
    for name in T.SOURCE_TABLES:
        df = T.read(spark, source_dir, name)
        if "ETLModifiedDate" in df.columns:
            parts.append(modified_date_profile(df, name))
    return reduce(DataFrame.unionAll, parts)


_SENTINEL = (
    "ETLModifiedDate >= TIMESTAMPTZ '1900-01-01 00:00:00+00' AND ETLModifiedDate < TIMESTAMPTZ '1900-01-02 00:00:00+00'"
)
SOURCE_MODIFIED_DATES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count, "
    f"count(*) FILTER (WHERE ETLModifiedDate IS NULL) AS row_nulls, "
    f"count(*) FILTER (WHERE {_SENTINEL}) AS sentinel_count, "
    f"CAST(min(ETLModifiedDate) FILTER (WHERE NOT ({_SENTINEL})) AS TIMESTAMP) AS first_modified, "
    f"CAST(max(ETLModifiedDate) FILTER (WHERE NOT ({_SENTINEL})) AS TIMESTAMP) AS last_modified "
    f"FROM {t}"
    for t in T.SOURCE_TABLES
).replace("row_nulls", "null_count")
