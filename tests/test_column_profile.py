"""Exact column profiles on a tiny table of awkward values."""

import datetime as dt
import math

from lakeload.plans.profiling import column_profile


def _profile(df):
    return {r["column_name"]: (r["row_count"], r["null_count"], r["distinct_count"]) for r in column_profile(df, "t").collect()}


def test_values_count_as_equal_only_if_they_are(spark):
    # One hour apart in UTC, the same local time on the night when clocks go back.
    first = dt.datetime(2024, 10, 27, 0, 30, tzinfo=dt.timezone.utc)
    rows = [(0.0, b"\x01", "a", first), (-0.0, b"\xff", "a ", first + dt.timedelta(hours=1)), (math.nan, b"\xff", None, None), (math.nan, None, "", None)]
    df = spark.createDataFrame(rows, "d double, b binary, s string, t timestamp")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        assert _profile(df) == {"d": (4, 0, 2), "b": (4, 1, 2), "s": (4, 1, 3), "t": (4, 2, 2)}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_columns_of_an_empty_table_are_listed(spark):
    assert _profile(spark.createDataFrame([], "a int, b string")) == {"a": (0, 0, 0), "b": (0, 0, 0)}
