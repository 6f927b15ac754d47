"""Column selection, masking, audit columns, the lake path and the source settings."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lakeload.operators.audit import AUDIT_COLUMNS, add_audit
from lakeload.operators.columns import MissingColumnError, drop_columns, keep_columns
from lakeload.operators.masking import apply_policy, mask_columns, mask_requested
from lakeload.operators.sink import snapshot_path
from lakeload.sources.jdbc import JdbcSource


def test_mask_replaces_nulls_keeps_position_and_becomes_string(spark):
    df = spark.createDataFrame([(1, 40), (2, None)], "id int, Age int")
    out = mask_columns(df, {"Age": "-1"})
    assert out.columns == ["id", "Age"]
    assert out.schema["Age"].dataType.simpleString() == "string"
    assert sorted(out.collect()) == [(1, "-1"), (2, "-1")]


def test_mask_matches_names_without_case_and_takes_policy_spelling(spark):
    df = spark.createDataFrame([(1, 40)], "id int, Age int")
    out = mask_columns(df, {"AGE": "masked"})
    assert out.columns == ["id", "AGE"]
    assert out.collect()[0]["AGE"] == "masked"


def test_mask_of_missing_column_fails_closed(spark):
    df = spark.createDataFrame([(1, "a@b.org")], "id int, EmailAddress string")
    with pytest.raises(MissingColumnError) as err:
        mask_columns(df, {"EmailAddressNK": "masked"}, "Model.DimEmailAddress")
    assert "EmailAddressNK" in str(err.value)


def test_masking_twice_changes_nothing_more(spark):
    df = spark.createDataFrame([(1, "x", None)], "id int, a string, b string")
    once = mask_columns(df, {"a": "masked", "b": "masked"})
    twice = mask_columns(once, {"a": "masked", "b": "masked"})
    assert once.collect() == twice.collect()


@pytest.mark.parametrize(
    "flag, masked",
    [("true", True), (True, True), ("false", False), (False, False), ("True", False), ("1", False), (1, False), ("", False), (None, False)],
)
def test_only_the_exact_true_flag_masks(spark, flag, masked):
    df = spark.createDataFrame([(1, "x")], "id int, name string")
    out = apply_policy(df, {"name": "masked"}, flag)
    assert mask_requested(flag) is masked
    assert (out.collect()[0]["name"] == "masked") is masked


def test_table_without_policy_ignores_the_switch(spark):
    df = spark.createDataFrame([(1, "x")], "id int, name string")
    assert apply_policy(df, {}, "true").collect() == df.collect()


def test_keep_columns_orders_and_keeps_repeats(spark):
    df = spark.createDataFrame([(1, "a", "x"), (1, "a", "x")], "id int, seg string, other string")
    out = keep_columns(df, ["seg", "ID"])
    assert out.columns == ["seg", "ID"]
    assert out.count() == 2


def test_keep_of_missing_column_raises(spark):
    df = spark.createDataFrame([(1,)], "id int")
    with pytest.raises(MissingColumnError):
        keep_columns(df, ["id", "nope"])


def test_drop_ignores_missing_and_case(spark):
    df = spark.createDataFrame([(1, b"\x00")], "id int, MaxRowVersion binary")
    assert drop_columns(df, ["maxrowversion", "not_there"]).columns == ["id"]
    spark.conf.set("spark.sql.caseSensitive", "true")
    try:
        assert drop_columns(df, ["maxrowversion"]).columns == ["id"]
        assert keep_columns(df, ["ID"]).columns == ["ID"]
    finally:
        spark.conf.unset("spark.sql.caseSensitive")


def test_audit_columns_are_appended_in_order(spark):
    df = spark.createDataFrame([(1,)], "id int")
    ts = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    out = add_audit(df, "job", "Model.T", ts)
    assert out.columns == ["id", *AUDIT_COLUMNS]
    row = out.collect()[0]
    assert (row["JobName"], row["TableName"]) == ("job", "Model.T")
    assert out.schema["JobRunDate"].dataType.simpleString() == "timestamp"
    assert out.select(F.unix_timestamp("JobRunDate")).collect()[0][0] == int(ts.timestamp())


@pytest.mark.parametrize("area, table", [("..", "T"), ("DATADB", ".."), ("a/b", "T"), ("DATADB", ""), ("", "T")])
def test_snapshot_path_rejects_names_that_escape_the_table_folder(area, table):
    with pytest.raises(ValueError):
        snapshot_path("/lake", area, table)


def test_snapshot_path_layout():
    assert snapshot_path("s3a://bucket/", "DATADB", "DimSource") == "s3a://bucket/DATADB/DimSource"


def test_jdbc_source_keeps_password_out_of_repr():
    # Made-up connection settings for the test.
    src = JdbcSource("jdbc:sqlserver://db.example:1433;databaseName=Sales;", "reader", "not-a-real-secret", fetchsize=5000)
    assert "not-a-real-secret" not in repr(src)
    opts = src.reader_options()
    assert opts["password"] == "not-a-real-secret" and opts["fetchsize"] == "5000"


def test_jdbc_reads_hand_their_options_to_spark(spark):
    # A made-up driver class: Spark fails while loading it, before any connection is tried.
    from lakeload.sources.base import SourceTable, SplitSpec

    src = JdbcSource("jdbc:example://db.invalid:1433;databaseName=Sales;", "reader", "x", driver="com.example.NoSuchDriver")
    for read in (
        lambda: src.read_table(spark, "Model.DimAddress"),
        lambda: src.read_query(spark, "SELECT AddressSK FROM Model.DimAddress", split=SplitSpec("AddressSK", 0, 100, 4)),
        lambda: src.read(spark, SourceTable("Model.DimAddress", "dim_address")),
    ):
        with pytest.raises(Exception) as err:
            read()
        assert "com.example.NoSuchDriver" in str(err.value)
