"""Single load steps previewed over the extracts, against expected-result SQL."""

import pytest

from lakeload.plans import steps
from tests.conftest import odd_dir, sf_dir
from tests.helpers import assert_same_rows, duck

CASES = {
    "keep_columns": (steps.keep_columns, steps.KEEP_COLUMNS_SQL),
    "drop_columns": (steps.drop_columns, steps.DROP_COLUMNS_SQL),
    "mask_columns": (steps.mask_columns, steps.MASK_COLUMNS_SQL),
    "mask_switch": (steps.mask_switch, steps.MASK_SWITCH_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_step_matches_expected_sql(spark, name, folder):
    path = odd_dir() if folder == "odd" else sf_dir(folder)
    fn, sql = CASES[name]
    assert_same_rows(fn(spark, path), duck(path), sql)


def test_raw_landing_copy_round_trips(spark, lake):
    path = odd_dir()
    assert_same_rows(steps.parquet_overwrite_sink(spark, path, root=lake), duck(path), steps.PARQUET_OVERWRITE_SINK_SQL)


def test_second_write_replaces_the_first_whole(spark, lake):
    from lakeload.operators.sink import read_snapshot, write_snapshot

    small = spark.createDataFrame([(1, "a")], "k bigint, v string")
    other = spark.createDataFrame([(2.5,), (3.5,)], "x double")
    write_snapshot(small, lake, "raw", "t")
    write_snapshot(other, lake, "raw", "t")
    back = read_snapshot(spark, lake, "raw", "t")
    assert back.columns == ["x"] and sorted(r[0] for r in back.collect()) == [2.5, 3.5]


def test_audit_step_appends_three_columns(spark):
    df = steps.audit_columns(spark, sf_dir("sf0.001"))
    assert df.columns[-3:] == ["JobName", "JobRunDate", "TableName"]
    assert df.select("JobName", "TableName").distinct().collect() == [("glue-job-dimconstituent-data-migration", "Model.DimConstituent")]


def test_max_records_per_file_splits_the_snapshot(spark, lake):
    import glob

    from lakeload.operators.sink import write_snapshot

    df = spark.range(10).coalesce(1)
    path = write_snapshot(df, lake, "raw", "ten", max_records_per_file=3)
    assert len(glob.glob(f"{path}/*.parquet")) == 4
    assert spark.read.parquet(path).count() == 10
