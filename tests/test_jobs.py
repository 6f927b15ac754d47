"""Jobs: order, one run timestamp, checks before writing, and stopping at a failure."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lakeload.operators.columns import MissingColumnError
from lakeload.plans import specs as S
from lakeload.plans.loads import PreflightError, load_table, read_table_snapshot, run_job, split_for
from lakeload.sources.extracts import ParquetExtracts
from tests.conftest import sf_dir

TS1 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
TS2 = dt.datetime(2024, 1, 2, tzinfo=dt.timezone.utc)


class EditedSource:
    """Extracts with one table changed by a function, to stage failures."""

    def __init__(self, folder, extract, change):
        self.inner = ParquetExtracts(folder)
        self.extract = extract
        self.change = change

    def read(self, spark, table, split=None):
        df = self.inner.read(spark, table, split)
        return self.change(df) if table.extract == self.extract else df


def _stamp(spark, root, spec):
    return {r[0] for r in read_table_snapshot(spark, root, spec).select("JobRunDate").distinct().collect()}


def test_job_summary_and_single_timestamp(spark, lake):
    src = ParquetExtracts(sf_dir("sf0.001"))
    summary = run_job(spark, src, S.WAREHOUSE, lake, "true").collect()
    assert [r["TableName"] for r in summary] == [s.table_name for s in S.WAREHOUSE.tables]
    stamps = set()
    for spec in S.WAREHOUSE.tables:
        stamps |= _stamp(spark, lake, spec)
    assert len(stamps) == 1


def test_missing_column_stops_job_before_any_write(spark, lake):
    src = EditedSource(sf_dir("sf0.001"), "dim_constituent", lambda df: df.withColumnRenamed("C360ConstituentNK", "NK"))
    with pytest.raises(PreflightError) as err:
        run_job(spark, src, S.WAREHOUSE, lake, "false", TS1)
    assert "C360ConstituentNK" in str(err.value)
    with pytest.raises(Exception):
        spark.read.parquet(f"{lake}/DATADB/DimSource").count()


def test_renamed_pii_column_fails_the_masked_load(spark, lake):
    src = EditedSource(sf_dir("sf0.001"), "dim_email_address", lambda df: df.withColumnRenamed("EmailAddressNK", "Email"))
    with pytest.raises(MissingColumnError):
        load_table(spark, src, S.EMAIL, lake, "true", TS1)


def test_failure_while_writing_stops_the_job(spark, lake):
    folder = sf_dir("sf0.001")
    run_job(spark, ParquetExtracts(folder), S.WAREHOUSE, lake, "false", TS1)
    failing = EditedSource(folder, "dim_constituent_demographic", lambda df: df.where(F.assert_true(F.lit(False)).isNull()))
    with pytest.raises(Exception):
        run_job(spark, failing, S.WAREHOUSE, lake, "false", TS2)
    naive = lambda ts: ts.replace(tzinfo=None)
    assert _stamp(spark, lake, S.SOURCE) == {naive(TS2)}
    assert _stamp(spark, lake, S.EMAIL) == {naive(TS2)}
    for spec in (S.ADDRESS, S.CONSTITUENT_ADDRESS, S.CONSTITUENT):
        assert _stamp(spark, lake, spec) == {naive(TS1)}
    summary = {r["TableName"]: r["row_count"] for r in run_job(spark, ParquetExtracts(folder), S.WAREHOUSE, lake, "false", TS2).collect()}
    assert summary["Model.DimConstituentAggDemographic"] == spark.read.parquet(f"{folder}/dim_constituent_demographic.parquet").count()


def test_source_without_row_version_still_loads(spark, lake):
    src = EditedSource(sf_dir("sf0.001"), "dim_source", lambda df: df.drop("maxrowversion"))
    load_table(spark, src, S.SOURCE, lake, "false", TS1)
    assert "maxrowversion" not in read_table_snapshot(spark, lake, S.SOURCE).columns


def test_empty_source_leaves_empty_table_with_schema_and_others_untouched(spark, lake):
    folder = sf_dir("sf0.001")
    run_job(spark, ParquetExtracts(folder), S.PROSPECTS, lake, "false", TS1)
    empty = EditedSource(folder, "dim_prospect", lambda df: df.where(F.lit(False)))
    load_table(spark, empty, S.PROSPECT, lake, "false", TS2)
    snap = read_table_snapshot(spark, lake, S.PROSPECT)
    assert snap.count() == 0
    assert snap.columns == ["IndividualFirstName", "IndividualLastName", "JobName", "JobRunDate", "TableName"]
    assert read_table_snapshot(spark, lake, S.PROSPECT_DEMOGRAPHIC).count() > 0


def test_catalog_labels():
    got = [(s.table_name, s.job_name, f"{s.area}/{s.table}") for s in S.ALL_TABLES]
    assert got == [
        ("DataWarehouse.DimSource", "glue-job-datawarehouse-dim-migration", "DATADB/DimSource"),
        ("Model.DimEmailAddress", "datawarehouse-dim-migration", "DATADB/DimEmailAddress"),
        ("Model.DimConstituentAggDemographic", "datawarehouse-dim-migration", "DATADB/DimConstituentAggDemographic"),
        ("Model.DimAddress", "datawarehouse-dim-migration", "DATADB/DimAddress"),
        ("Model.FactConstituentAddress", "datawarehouse-dim-migration", "DATADB/FactConstituentAddress"),
        ("Model.DimConstituent", "glue-job-dimconstituent-data-migration", "DATADB/DimConstituent"),
        ("Prospect.DimProspect", "glue-job-prospectdb-data-migration", "Prospect/DimProspect"),
        ("Prospect.DimProspectDemographic", "glue-job-prospectdb-data-migration", "Prospect/DimProspectDemographic"),
    ]


class SplittingExtracts(ParquetExtracts):
    """Extracts that a job splits like a database, to check split loads."""

    parallel_scan = False


def test_split_job_writes_the_same_snapshots(spark, tmp_path):
    src = SplittingExtracts(sf_dir("sf0.001"))
    plain, split = str(tmp_path / "plain"), str(tmp_path / "split")
    run_job(spark, src, S.WAREHOUSE, plain, "true", TS1)
    summary = run_job(spark, src, S.WAREHOUSE, split, "true", TS1, pieces=4).collect()
    assert split_for(spark, src, S.CONSTITUENT_ADDRESS, 4).pieces == 4
    assert split_for(spark, ParquetExtracts(sf_dir("sf0.001")), S.CONSTITUENT_ADDRESS, 4) is None
    assert all(r["row_count"] > 0 for r in summary)
    for spec in S.WAREHOUSE.tables:
        a = sorted(map(tuple, read_table_snapshot(spark, plain, spec).collect()), key=repr)
        b = sorted(map(tuple, read_table_snapshot(spark, split, spec).collect()), key=repr)
        assert a == b, spec.table_name


def test_every_spec_has_a_split_key_in_its_source(spark):
    src = ParquetExtracts(sf_dir("sf0.001"))
    for spec in S.ALL_TABLES:
        assert spec.split_column in src.read(spark, spec.source).columns
