"""Post-load reconciliation agrees on a clean run and catches a changed snapshot."""

import datetime as dt

from pyspark.sql import functions as F

from lakeload.operators.sink import write_snapshot
from lakeload.plans import reconcile, specs as S
from lakeload.sources.extracts import ParquetExtracts
from tests.conftest import odd_dir, sf_dir

RUN_TS = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def test_clean_run_reconciles(spark, lake):
    rows = reconcile.load_reconciliation(spark, odd_dir(), root=lake, run_ts=RUN_TS).collect()
    assert [r["TableName"] for r in rows] == [s.table_name for s in S.ALL_TABLES]
    assert all(r["reconciled"] and r["source_rows"] == r["lake_rows"] for r in rows)


def test_changed_snapshot_is_caught(spark, lake, tmp_path):
    folder = sf_dir("sf0.001")
    reconcile.load_reconciliation(spark, folder, root=lake, run_ts=RUN_TS)
    snap = spark.read.parquet(f"{lake}/DATADB/DimAddress")
    # Stage two faults on copies: one row lost, one city changed.
    lost = snap.limit(int(snap.count()) - 1)
    changed = snap.withColumn("CityName", F.when(F.col("AddressSK") == snap.agg(F.min("AddressSK")).first()[0], F.lit("X")).otherwise(F.col("CityName")))
    for name, df in (("lost", lost), ("changed", changed)):
        root = str(tmp_path / name)
        write_snapshot(df, root, "DATADB", "DimAddress")
        row = reconcile.reconcile(spark, ParquetExtracts(folder), root, "false", (S.ADDRESS,), RUN_TS).collect()[0]
        assert not row["reconciled"], name
        assert row["source_rows"] - row["lake_rows"] == (1 if name == "lost" else 0)
