"""The twelve table loads: rows, column order, types, audit stamps and the lake folder."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lakeload.plans import nightly as N
from tests.conftest import odd_dir, sf_dir
from tests.helpers import assert_same_rows, duck

RUN_TS = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)

STAMPS = "JobName string, JobRunDate timestamp, TableName string"

LOADS = {
    "load_source": (
        N.load_source,
        N.LOAD_SOURCE_SQL,
        "DATADB/DimSource",
        "SourceSK bigint, SourceName string, SourceSystemCode string, IsActive boolean, ETLModifiedDate timestamp",
    ),
    "load_email_masked": (
        N.load_email_masked,
        N.LOAD_EMAIL_MASKED_SQL,
        "DATADB/DimEmailAddress",
        "EmailAddressSK bigint, EmailAddressNK string, ProspectID string, CEREmailID string, ConstituentSK bigint, "
        "SourceSK bigint, Segment string, EmailStatus string, maxrowversion binary, ETLModifiedDate timestamp",
    ),
    "load_email_clear": (
        N.load_email_clear,
        N.LOAD_EMAIL_CLEAR_SQL,
        "DATADB/DimEmailAddress",
        "EmailAddressSK bigint, EmailAddressNK string, ProspectID bigint, CEREmailID string, ConstituentSK bigint, "
        "SourceSK bigint, Segment string, EmailStatus string, maxrowversion binary, ETLModifiedDate timestamp",
    ),
    "load_demographic_masked": (
        N.load_demographic_masked,
        N.LOAD_DEMOGRAPHIC_MASKED_SQL,
        "DATADB/DimConstituentAggDemographic",
        "Age int, ChildrenInterestsIndicator boolean, Education string, EthnicCode string, EthnicGroup string, "
        "EthnicIq int, EthnicIqZip4 string, GrandChildrenIndicator string, HomeToIncomeRatio double, "
        "HomeToIncomeRatioZip4 double, IncomeChangeIn12Month decimal(19,4), IncomeIqPlus int, "
        "IncomeIqPlusDisplay string, IncomeIqPlusDisplayZip4 string, IncomeIqPlusRatio double, "
        "IncomeIqPlusRatioZip4 double, IncomeIqPlusZip4 int, LanguageCode string, Marital string, "
        "SpendexEducation string, SpendexEducationZip4 int",
    ),
    "load_demographic_clear": (
        N.load_demographic_clear,
        N.LOAD_DEMOGRAPHIC_CLEAR_SQL,
        "DATADB/DimConstituentAggDemographic",
        "Age int, ChildrenInterestsIndicator boolean, Education string, EthnicCode string, EthnicGroup string, "
        "EthnicIq int, EthnicIqZip4 int, GrandChildrenIndicator boolean, HomeToIncomeRatio double, "
        "HomeToIncomeRatioZip4 double, IncomeChangeIn12Month decimal(19,4), IncomeIqPlus int, "
        "IncomeIqPlusDisplay string, IncomeIqPlusDisplayZip4 string, IncomeIqPlusRatio double, "
        "IncomeIqPlusRatioZip4 double, IncomeIqPlusZip4 int, LanguageCode string, Marital string, "
        "SpendexEducation int, SpendexEducationZip4 int",
    ),
    "load_address": (
        N.load_address,
        N.LOAD_ADDRESS_SQL,
        "DATADB/DimAddress",
        "AddressSK bigint, CityName string, PostalCode string, PostalCodeExtension string, CountryCode string, "
        "CountryDescription string",
    ),
    "load_constituent_address": (
        N.load_constituent_address,
        N.LOAD_CONSTITUENT_ADDRESS_SQL,
        "DATADB/FactConstituentAddress",
        "ConstituentSK bigint, AddressSK bigint, ConstituentAddressPreferredIndicator boolean",
    ),
    "load_constituent": (
        N.load_constituent,
        N.LOAD_CONSTITUENT_SQL,
        "DATADB/DimConstituent",
        "ConstituentSK bigint, C360ConstituentNK string",
    ),
    "load_prospect_masked": (
        N.load_prospect_masked,
        N.LOAD_PROSPECT_MASKED_SQL,
        "Prospect/DimProspect",
        "IndividualFirstName string, IndividualLastName string",
    ),
    "load_prospect_clear": (
        N.load_prospect_clear,
        N.LOAD_PROSPECT_CLEAR_SQL,
        "Prospect/DimProspect",
        "IndividualFirstName string, IndividualLastName string",
    ),
    "load_prospect_demographic_masked": (
        N.load_prospect_demographic_masked,
        N.LOAD_PROSPECT_DEMOGRAPHIC_MASKED_SQL,
        "Prospect/DimProspectDemographic",
        "IndividualAge string, IndividualGender string, Individualethnicityidentificationsystemcode string, "
        "IndividualEthnicityIdentificationSystemV2Code string, IndividualAIQ_ID bigint, IndividualInfutorPID string",
    ),
    "load_prospect_demographic_clear": (
        N.load_prospect_demographic_clear,
        N.LOAD_PROSPECT_DEMOGRAPHIC_CLEAR_SQL,
        "Prospect/DimProspectDemographic",
        "IndividualAge int, IndividualGender string, Individualethnicityidentificationsystemcode string, "
        "IndividualEthnicityIdentificationSystemV2Code string, IndividualAIQ_ID bigint, IndividualInfutorPID string",
    ),
}


def _types(df):
    return [(f.name, f.dataType.simpleString()) for f in df.schema.fields]


def _expected_types(spec):
    out = []
    for part in (spec + ", " + STAMPS).split(", "):
        name, typ = part.split(" ", 1)
        out.append((name, typ))
    return out


@pytest.mark.parametrize("name", sorted(LOADS))
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_load_rows_types_and_stamps(spark, lake, name, folder):
    path = odd_dir() if folder == "odd" else sf_dir(folder)
    fn, sql, sub, columns = LOADS[name]
    df = fn(spark, path, root=lake, run_ts=RUN_TS)
    assert _types(df) == _expected_types(columns)
    assert_same_rows(df.drop("JobRunDate"), duck(path), sql)
    stamps = df.select("JobRunDate").distinct().collect()
    assert [r[0].replace(tzinfo=dt.timezone.utc) for r in stamps] == [RUN_TS]
    on_disk = spark.read.parquet(f"{lake}/{sub}")
    assert on_disk.count() == df.count()


def test_rerun_with_same_timestamp_gives_identical_snapshot(spark, lake):
    path = sf_dir("sf0.001")
    first = N.load_email_masked(spark, path, root=lake, run_ts=RUN_TS).collect()
    second = N.load_email_masked(spark, path, root=lake, run_ts=RUN_TS).collect()
    assert sorted(map(tuple, first)) == sorted(map(tuple, second))


def test_clear_run_replaces_masked_snapshot(spark, lake):
    path = sf_dir("sf0.001")
    N.load_prospect_masked(spark, path, root=lake, run_ts=RUN_TS)
    clear = N.load_prospect_clear(spark, path, root=lake, run_ts=RUN_TS)
    assert clear.where(F.col("IndividualFirstName") == "masked@masked.com").count() == 0
    assert clear.count() == spark.read.parquet(f"{path}/dim_prospect.parquet").count()


def test_masked_prospects_keep_one_row_per_source_row(spark, lake):
    path = sf_dir("sf0.001")
    df = N.load_prospect_masked(spark, path, root=lake, run_ts=RUN_TS)
    assert df.count() == spark.read.parquet(f"{path}/dim_prospect.parquet").count()
    assert df.distinct().count() == 1
