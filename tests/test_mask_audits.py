"""Masking audits: token leaks, clear email-shaped values, type changes and agreement."""

import datetime as dt
import re

from pyspark.sql import functions as F

from lakeload.plans import mask_audits, specs as S
from lakeload.plans.loads import run_job
from lakeload.sources.extracts import ParquetExtracts
from tests.conftest import odd_dir, sf_dir

RUN_TS = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
EMAIL = re.compile(r"^[^@\s]+@[^@\s]+\.[^@\s]+$")


def test_leak_audit_finds_no_leak(spark, lake):
    path = odd_dir()
    rows = mask_audits.masked_snapshot_leak_audit(spark, path, root=lake, run_ts=RUN_TS).collect()
    assert len(rows) == 15
    assert all(r["mismatch_count"] == 0 for r in rows)
    counts = {s.table_name: spark.read.parquet(f"{path}/{s.source.extract}.parquet").count() for s in S.MASKABLE_TABLES}
    assert all(r["row_count"] == counts[r["TableName"]] for r in rows)
    assert {(r["column_name"], r["token"]) for r in rows if r["TableName"] == "Prospect.DimProspectDemographic"} == {
        ("IndividualAge", "-1"),
        ("IndividualGender", "masked"),
    }


def test_pii_scan_matches_brute_force_over_written_snapshots(spark, lake):
    path = sf_dir("sf0.001")
    got = {(r["TableName"], r["column_name"]): (r["value_count"], r["email_like_count"]) for r in mask_audits.masked_snapshot_pii_scan(spark, path, run_ts=RUN_TS).collect()}
    for job in (S.WAREHOUSE, S.PROSPECTS):
        run_job(spark, ParquetExtracts(path), job, lake, "true", RUN_TS)
    expected = {}
    for spec in S.ALL_TABLES:
        snap = spark.read.parquet(f"{lake}/{spec.area}/{spec.table}")
        skip = {c.lower() for c in spec.mask} | {"jobname", "tablename"}
        for f in snap.schema.fields:
            if f.dataType.simpleString() == "string" and f.name.lower() not in skip:
                values = [r[0] for r in snap.select(f.name).collect() if r[0] is not None]
                expected[(spec.table_name, f.name)] = (len(values), sum(1 for v in values if EMAIL.match(v.strip())))
    assert got == expected
    assert ("Model.DimEmailAddress", "EmailAddressNK") not in got


def test_type_change_report(spark):
    rows = mask_audits.mask_type_change_report(spark, sf_dir("sf0.001")).collect()
    changed = {(r["TableName"], r["column_name"]) for r in rows if r["changed"]}
    assert changed == {
        ("Model.DimEmailAddress", "ProspectID"),
        ("Model.DimConstituentAggDemographic", "EthnicIqZip4"),
        ("Model.DimConstituentAggDemographic", "GrandChildrenIndicator"),
        ("Model.DimConstituentAggDemographic", "SpendexEducation"),
        ("Prospect.DimProspectDemographic", "IndividualAge"),
    }
    assert len(rows) == 13 + 24 + 5 + 9
    positions = [r["position"] for r in rows if r["TableName"] == "Prospect.DimProspect"]
    assert positions == [1, 2, 3, 4, 5]


def test_masked_and_clear_agree_outside_masked_columns(spark, lake):
    path = odd_dir()
    rows = {r["TableName"]: r for r in mask_audits.masked_clear_snapshot_agreement(spark, path, root=lake, run_ts=RUN_TS).collect()}
    assert {k: v["compared_columns"] for k, v in rows.items()} == {
        "Model.DimEmailAddress": 10,
        "Model.DimConstituentAggDemographic": 16,
        "Prospect.DimProspect": 3,
        "Prospect.DimProspectDemographic": 7,
    }
    assert all(v["unmatched_rows"] == 0 and v["masked_rows"] == v["clear_rows"] for v in rows.values())


def test_agreement_detects_a_difference(spark, lake):
    class Shifted:
        """Extracts whose email table changes between the two reads, to prove the check bites."""

        def __init__(self, folder):
            self.inner = ParquetExtracts(folder)
            self.reads = 0

        def read(self, spark, table, split=None):
            df = self.inner.read(spark, table, split)
            if table.extract == "dim_email_address":
                self.reads += 1
                if self.reads == 1:
                    return df.limit(10)
            return df

    rows = mask_audits.snapshot_agreement(spark, Shifted(sf_dir("sf0.001")), lake, RUN_TS, specs=(S.EMAIL,)).collect()
    assert rows[0]["unmatched_rows"] > 0


def test_values_planted_in_a_written_lake_are_found(spark, tmp_path):
    path, written, planted = sf_dir("sf0.001"), str(tmp_path / "written"), str(tmp_path / "planted")
    spec = next(s for s in S.MASKABLE_TABLES if "EmailAddressNK" in s.mask)
    mask_audits.write_masked(spark, ParquetExtracts(path), written, [spec], RUN_TS)
    snap = spark.read.parquet(f"{written}/{spec.area}/{spec.table}")
    # Made up for the test: one address in a masked column and one in a clear column.
    leak = snap.limit(1).withColumn("EmailAddressNK", F.lit("leak@example.org")).withColumn("Segment", F.lit("typo@example.org"))
    snap.unionByName(leak).write.parquet(f"{planted}/{spec.area}/{spec.table}")
    leaks = {r["column_name"]: r["mismatch_count"] for r in mask_audits.leak_audit(spark, planted, [spec]).collect()}
    assert leaks.pop("EmailAddressNK") == 1 and not any(leaks.values())
    found = {r["column_name"]: r["email_like_count"] for r in mask_audits.pii_scan(spark, planted, [spec]).collect()}
    assert found["Segment"] == 1
