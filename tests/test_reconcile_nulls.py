"""Fingerprints and profiles of awkward tables: moved values next to nulls, and no rows at all."""

from lakeload.plans import profiling, reconcile


def test_value_moved_into_a_null_neighbour_changes_the_fingerprint(spark):
    prints = []
    for row in (("x", None), (None, "x")):
        df = spark.createDataFrame([row], "a string, b string")
        prints.append(df.agg(*reconcile.fingerprint(df)).first()["print"])
    assert prints[0] != prints[1]


def test_sketched_profile_of_an_empty_table_has_a_row_per_column(spark):
    empty = spark.createDataFrame([], "a string, b int")
    assert sorted(tuple(r) for r in profiling.approx_profile(empty, "t").collect()) == [("t", "a", 0, 0.0), ("t", "b", 0, 0.0)]
