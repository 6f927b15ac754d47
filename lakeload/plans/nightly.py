"""The nightly loads as callable queries over a folder of source extracts.

Each function takes a session and the folder that holds the source tables as
``<name>.parquet``, refreshes its lake table(s) and returns what it wrote, read
back from the lake. ``root`` is the lake root (a fresh folder inside the
session's shared scratch folder when omitted) and ``run_ts`` the run timestamp
(now when omitted).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.operators.audit import RunTimestamp
from lakeload.operators.sink import read_snapshot, write_snapshot
from lakeload.plans import specs as S
from lakeload.plans.loads import lake_root, load_table, preflight, read_table_snapshot, run_job
from lakeload.sources.base import SplitSpec
from lakeload.sources.extracts import ParquetExtracts
from lakeload.sources.lookup import force_parse, parse_csv_lines, read_csv_lookup

MASK_ON = "true"
MASK_OFF = "false"


def _load(spark, source_dir, spec, mask, root, run_ts) -> DataFrame:
    root = lake_root(spark, root)
    load_table(spark, ParquetExtracts(source_dir), spec, root, mask, run_ts)
    return read_table_snapshot(spark, root, spec)


def load_source(spark: SparkSession, source_dir: str, root: str | None = None, run_ts: RunTimestamp = None) -> DataFrame:
    """Source-system dimension, whole but for its row-version column."""
    return _load(spark, source_dir, S.SOURCE, MASK_OFF, root, run_ts)


def load_email_masked(spark: SparkSession, source_dir: str, root: str | None = None, run_ts: RunTimestamp = None) -> DataFrame:
    """Email dimension, whole, with address, prospect id and email id masked."""
    return _load(spark, source_dir, S.EMAIL, MASK_ON, root, run_ts)


def load_email_clear(spark: SparkSession, source_dir: str, root: str | None = None, run_ts: RunTimestamp = None) -> DataFrame:
    """Email dimension, whole, in clear."""
    return _load(spark, source_dir, S.EMAIL, MASK_OFF, root, run_ts)


def load_demographic_masked(spark: SparkSession, source_dir: str, root: str | None = None, run_ts: RunTimestamp = None) -> DataFrame:
    """The 21 constituent demographic attributes with eight sensitive ones masked."""
    return _load(spark, source_dir, S.DEMOGRAPHIC, MASK_ON, root, run_ts)


def load_demographic_clear(spark: SparkSession, source_dir: str, root: str | None = None, run_ts: RunTimestamp = None) -> DataFrame:
    """The 21 constituent demographic attributes in clear."""
    return _load(spark, source_dir, S.DEMOGRAPHIC, MASK_OFF, root, run_ts)


def load_address(spark: SparkSession, source_dir: str, root: str | None = None, run_ts: RunTimestamp = None) -> DataFrame:
    """Address key, city, postal code and country columns."""
    return _load(spark, source_dir, S.ADDRESS, MASK_OFF, root, run_ts)


def load_constituent_address(spark: SparkSession, source_dir: str, root: str | None = None, run_ts: RunTimestamp = None) -> DataFrame:
    """The constituent-to-address bridge with its preferred flag."""
    return _load(spark, source_dir, S.CONSTITUENT_ADDRESS, MASK_OFF, root, run_ts)


def load_constituent(spark: SparkSession, source_dir: str, root: str | None = None, run_ts: RunTimestamp = None) -> DataFrame:
    """Constituent surrogate and natural keys."""
    return _load(spark, source_dir, S.CONSTITUENT, MASK_OFF, root, run_ts)


def load_prospect_masked(spark: SparkSession, source_dir: str, root: str | None = None, run_ts: RunTimestamp = None) -> DataFrame:
    """Prospect first and last names, both masked with the email-shaped token."""
    return _load(spark, source_dir, S.PROSPECT, MASK_ON, root, run_ts)


def load_prospect_clear(spark: SparkSession, source_dir: str, root: str | None = None, run_ts: RunTimestamp = None) -> DataFrame:
    """Prospect first and last names in clear."""
    return _load(spark, source_dir, S.PROSPECT, MASK_OFF, root, run_ts)


def load_prospect_demographic_masked(spark: SparkSession, source_dir: str, root: str | None = None, run_ts: RunTimestamp = None) -> DataFrame:
    """Six prospect demographic columns with age and gender masked."""
    return _load(spark, source_dir, S.PROSPECT_DEMOGRAPHIC, MASK_ON, root, run_ts)


def load_prospect_demographic_clear(spark: SparkSession, source_dir: str, root: str | None = None, run_ts: RunTimestamp = None) -> DataFrame:
    """Six prospect demographic columns in clear."""
    return _load(spark, source_dir, S.PROSPECT_DEMOGRAPHIC, MASK_OFF, root, run_ts)


def _job(spark, source_dir, job, mask, root, run_ts) -> DataFrame:
    return run_job(spark, ParquetExtracts(source_dir), job, lake_root(spark, root), mask, run_ts)


def warehouse_full_load_masked(spark: SparkSession, source_dir: str, root: str | None = None, run_ts: RunTimestamp = None) -> DataFrame:
    """Refresh the six warehouse tables with personal data masked; one summary row per table."""
    return _job(spark, source_dir, S.WAREHOUSE, MASK_ON, root, run_ts)


def warehouse_full_load_clear(spark: SparkSession, source_dir: str, root: str | None = None, run_ts: RunTimestamp = None) -> DataFrame:
    """Refresh the six warehouse tables in clear; one summary row per table."""
    return _job(spark, source_dir, S.WAREHOUSE, MASK_OFF, root, run_ts)


def prospect_full_load_masked(spark: SparkSession, source_dir: str, root: str | None = None, run_ts: RunTimestamp = None) -> DataFrame:
    """Refresh the two prospect tables with names, age and gender masked."""
    return _job(spark, source_dir, S.PROSPECTS, MASK_ON, root, run_ts)


def prospect_full_load_clear(spark: SparkSession, source_dir: str, root: str | None = None, run_ts: RunTimestamp = None) -> DataFrame:
    """Refresh the two prospect tables in clear."""
    return _job(spark, source_dir, S.PROSPECTS, MASK_OFF, root, run_ts)


def source_schema_preflight(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every column that the eight loads keep, mask or drop, checked against its source."""
    return preflight(spark, ParquetExtracts(source_dir), S.ALL_TABLES)


# The territory lookup: its lake folder and the typed columns of the file.
TERRITORY_AREA = S.WAREHOUSE_AREA
TERRITORY_TABLE = "territory"
TERRITORY_SCHEMA = "TerritoryID INT, TerritoryCode STRING, TerritoryLabel STRING"


def publish_lookup(spark: SparkSession, parsed: DataFrame, root: str, area: str, table: str) -> DataFrame:
    """Validate a strictly parsed lookup, then overwrite its lake table and read it back.

    The parse is forced by a first pass, so a malformed line fails before the
    overwrite deletes the previous copy: the lake never holds a partial lookup.
    """
    parsed.select(force_parse(parsed)).collect()
    write_snapshot(parsed, root, area, table)
    return read_snapshot(spark, root, area, table)


def load_lookup_file(spark: SparkSession, path: str, schema: str, root: str, area: str, table: str) -> DataFrame:
    """Read a CSV lookup file strictly (header checked, fixed schema) and publish it."""
    return publish_lookup(spark, read_csv_lookup(spark, path, schema), root, area, table)


def territory_lookup_load(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Parse the territory CSV (held as numbered lines) and publish it under DATADB/territory."""
    lines = ParquetExtracts(source_dir).table(spark, "territory_csv")
    parsed = parse_csv_lines(lines, TERRITORY_SCHEMA)
    return publish_lookup(spark, parsed, lake_root(spark, root), TERRITORY_AREA, TERRITORY_TABLE)


# Key ranges that a split scan makes unless told otherwise.
SPLIT_PIECES = 16


def split_table_scan(
    spark: SparkSession,
    source_dir: str,
    column: str = "ConstituentSK",
    lower: int | None = None,
    upper: int | None = None,
    pieces: int = SPLIT_PIECES,
) -> DataFrame:
    """Read the bridge table as ``pieces`` key-range scans whose union is the whole table.

    Missing bounds are taken from the column's minimum and maximum (one small
    aggregate). Each piece is a scan of its own: on an extract in key order it skips the other
    pieces' row groups, on an unsorted one it reads the whole file, so the piece count does not
    grow with the cluster.
    """
    source = ParquetExtracts(source_dir)
    if lower is None or upper is None:
        lo, hi = source.table(spark, S.CONSTITUENT_ADDRESS.source.extract).agg(F.min(column), F.max(column)).first()
        lower = lo if lower is None else lower
        upper = hi if upper is None else upper
        lower = 0 if lower is None else int(lower)
        upper = lower if upper is None else int(upper)
    split = SplitSpec(column, int(lower), int(upper), int(pieces))
    return source.read(spark, S.CONSTITUENT_ADDRESS.source, split)


WAREHOUSE_JOB_SUMMARY_SQL = f"""
SELECT '{S.SOURCE.table_name}' AS TableName, '{S.WAREHOUSE_SOURCE_JOB}' AS JobName,
       (SELECT count(*) FROM dim_source) AS row_count
UNION ALL SELECT 'Model.DimEmailAddress', '{S.WAREHOUSE_DIM_JOB}', (SELECT count(*) FROM dim_email_address)
UNION ALL SELECT 'Model.DimConstituentAggDemographic', '{S.WAREHOUSE_DIM_JOB}',
                 (SELECT count(*) FROM dim_constituent_demographic)
UNION ALL SELECT 'Model.DimAddress', '{S.WAREHOUSE_DIM_JOB}', (SELECT count(*) FROM dim_address)
UNION ALL SELECT 'Model.FactConstituentAddress', '{S.WAREHOUSE_DIM_JOB}',
                 (SELECT count(*) FROM fact_constituent_address)
UNION ALL SELECT 'Model.DimConstituent', 'glue-job-dimconstituent-data-migration', (SELECT count(*) FROM dim_constituent)
"""

PROSPECT_JOB_SUMMARY_SQL = """
SELECT 'Prospect.DimProspect' AS TableName, 'glue-job-prospectdb-data-migration' AS JobName,
       (SELECT count(*) FROM dim_prospect) AS row_count
UNION ALL SELECT 'Prospect.DimProspectDemographic', 'glue-job-prospectdb-data-migration',
                 (SELECT count(*) FROM dim_prospect_demographic)
"""

SPLIT_TABLE_SCAN_SQL = """
SELECT ConstituentSK, AddressSK, ConstituentAddressPreferredIndicator, LinkStatus,
       ETLModifiedDate::TIMESTAMP AS ETLModifiedDate
FROM fact_constituent_address
"""


# What each load writes, apart from the run timestamp (which a caller chooses):
# the kept columns in order, mask tokens in place, and the two audit labels.
LOAD_SOURCE_SQL = f"""
SELECT SourceSK, SourceName, SourceSystemCode, IsActive, ETLModifiedDate::TIMESTAMP AS ETLModifiedDate,
       '{S.WAREHOUSE_SOURCE_JOB}' AS JobName, '{S.SOURCE.table_name}' AS TableName
FROM dim_source
"""

LOAD_EMAIL_MASKED_SQL = f"""
SELECT EmailAddressSK, 'masked' AS EmailAddressNK, 'masked' AS ProspectID, 'masked' AS CEREmailID,
       ConstituentSK, SourceSK, Segment, EmailStatus, maxrowversion, ETLModifiedDate::TIMESTAMP AS ETLModifiedDate,
       '{S.WAREHOUSE_DIM_JOB}' AS JobName, 'Model.DimEmailAddress' AS TableName
FROM dim_email_address
"""

LOAD_EMAIL_CLEAR_SQL = f"""
SELECT EmailAddressSK, EmailAddressNK, ProspectID, CEREmailID,
       ConstituentSK, SourceSK, Segment, EmailStatus, maxrowversion, ETLModifiedDate::TIMESTAMP AS ETLModifiedDate,
       '{S.WAREHOUSE_DIM_JOB}' AS JobName, 'Model.DimEmailAddress' AS TableName
FROM dim_email_address
"""

LOAD_DEMOGRAPHIC_MASKED_SQL = f"""
SELECT Age, ChildrenInterestsIndicator, 'masked' AS Education, 'masked' AS EthnicCode, 'masked' AS EthnicGroup,
       EthnicIq, 'masked' AS EthnicIqZip4, 'masked' AS GrandChildrenIndicator, HomeToIncomeRatio,
       HomeToIncomeRatioZip4, IncomeChangeIn12Month, IncomeIqPlus, IncomeIqPlusDisplay, IncomeIqPlusDisplayZip4,
       IncomeIqPlusRatio, IncomeIqPlusRatioZip4, IncomeIqPlusZip4, 'masked' AS LanguageCode, 'masked' AS Marital,
       'masked' AS SpendexEducation, SpendexEducationZip4,
       '{S.WAREHOUSE_DIM_JOB}' AS JobName, 'Model.DimConstituentAggDemographic' AS TableName
FROM dim_constituent_demographic
"""

LOAD_DEMOGRAPHIC_CLEAR_SQL = f"""
SELECT Age, ChildrenInterestsIndicator, Education, EthnicCode, EthnicGroup, EthnicIq, EthnicIqZip4,
       GrandChildrenIndicator, HomeToIncomeRatio, HomeToIncomeRatioZip4, IncomeChangeIn12Month, IncomeIqPlus,
       IncomeIqPlusDisplay, IncomeIqPlusDisplayZip4, IncomeIqPlusRatio, IncomeIqPlusRatioZip4, IncomeIqPlusZip4,
       LanguageCode, Marital, SpendexEducation, SpendexEducationZip4,
       '{S.WAREHOUSE_DIM_JOB}' AS JobName, 'Model.DimConstituentAggDemographic' AS TableName
FROM dim_constituent_demographic
"""

LOAD_ADDRESS_SQL = f"""
SELECT AddressSK, CityName, PostalCode, PostalCodeExtension, CountryCode, CountryDescription,
       '{S.WAREHOUSE_DIM_JOB}' AS JobName, 'Model.DimAddress' AS TableName
FROM dim_address
"""

LOAD_CONSTITUENT_ADDRESS_SQL = f"""
SELECT ConstituentSK, AddressSK, ConstituentAddressPreferredIndicator,
       '{S.WAREHOUSE_DIM_JOB}' AS JobName, 'Model.FactConstituentAddress' AS TableName
FROM fact_constituent_address
"""

LOAD_CONSTITUENT_SQL = """
SELECT ConstituentSK, C360ConstituentNK,
       'glue-job-dimconstituent-data-migration' AS JobName, 'Model.DimConstituent' AS TableName
FROM dim_constituent
"""

LOAD_PROSPECT_MASKED_SQL = """
SELECT 'masked@masked.com' AS IndividualFirstName, 'masked@masked.com' AS IndividualLastName,
       'glue-job-prospectdb-data-migration' AS JobName, 'Prospect.DimProspect' AS TableName
FROM dim_prospect
"""

LOAD_PROSPECT_CLEAR_SQL = """
SELECT IndividualFirstName, IndividualLastName,
       'glue-job-prospectdb-data-migration' AS JobName, 'Prospect.DimProspect' AS TableName
FROM dim_prospect
"""

LOAD_PROSPECT_DEMOGRAPHIC_MASKED_SQL = """
SELECT '-1' AS IndividualAge, 'masked' AS IndividualGender, Individualethnicityidentificationsystemcode,
       IndividualEthnicityIdentificationSystemV2Code, IndividualAIQ_ID, IndividualInfutorPID,
       'glue-job-prospectdb-data-migration' AS JobName, 'Prospect.DimProspectDemographic' AS TableName
FROM dim_prospect_demographic
"""

LOAD_PROSPECT_DEMOGRAPHIC_CLEAR_SQL = """
SELECT IndividualAge, IndividualGender, Individualethnicityidentificationsystemcode,
       IndividualEthnicityIdentificationSystemV2Code, IndividualAIQ_ID, IndividualInfutorPID,
       'glue-job-prospectdb-data-migration' AS JobName, 'Prospect.DimProspectDemographic' AS TableName
FROM dim_prospect_demographic
"""


# Expected results: every column the eight loads keep, mask or drop, looked up in the
# source schemas without regard to case; a missing keep or mask column blocks.
SOURCE_SCHEMA_PREFLIGHT_SQL = f"""
WITH named(TableName, source, column_name, role) AS (VALUES
    ('{S.SOURCE.table_name}', 'dim_source', 'maxrowversion', 'drop'),
    ('Model.DimEmailAddress', 'dim_email_address', 'EmailAddressNK', 'mask'),
    ('Model.DimEmailAddress', 'dim_email_address', 'ProspectID', 'mask'),
    ('Model.DimEmailAddress', 'dim_email_address', 'CEREmailID', 'mask'),
    ('Model.DimConstituentAggDemographic', 'dim_constituent_demographic', 'Age', 'keep'),
    ('Model.DimConstituentAggDemographic', 'dim_constituent_demographic', 'ChildrenInterestsIndicator', 'keep'),
    ('Model.DimConstituentAggDemographic', 'dim_constituent_demographic', 'Education', 'keep'),
    ('Model.DimConstituentAggDemographic', 'dim_constituent_demographic', 'EthnicCode', 'keep'),
    ('Model.DimConstituentAggDemographic', 'dim_constituent_demographic', 'EthnicGroup', 'keep'),
    ('Model.DimConstituentAggDemographic', 'dim_constituent_demographic', 'EthnicIq', 'keep'),
    ('Model.DimConstituentAggDemographic', 'dim_constituent_demographic', 'EthnicIqZip4', 'keep'),
    ('Model.DimConstituentAggDemographic', 'dim_constituent_demographic', 'GrandChildrenIndicator', 'keep'),
    ('Model.DimConstituentAggDemographic', 'dim_constituent_demographic', 'HomeToIncomeRatio', 'keep'),
    ('Model.DimConstituentAggDemographic', 'dim_constituent_demographic', 'HomeToIncomeRatioZip4', 'keep'),
    ('Model.DimConstituentAggDemographic', 'dim_constituent_demographic', 'IncomeChangeIn12Month', 'keep'),
    ('Model.DimConstituentAggDemographic', 'dim_constituent_demographic', 'IncomeIqPlus', 'keep'),
    ('Model.DimConstituentAggDemographic', 'dim_constituent_demographic', 'IncomeIqPlusDisplay', 'keep'),
    ('Model.DimConstituentAggDemographic', 'dim_constituent_demographic', 'IncomeIqPlusDisplayZip4', 'keep'),
    ('Model.DimConstituentAggDemographic', 'dim_constituent_demographic', 'IncomeIqPlusRatio', 'keep'),
    ('Model.DimConstituentAggDemographic', 'dim_constituent_demographic', 'IncomeIqPlusRatioZip4', 'keep'),
    ('Model.DimConstituentAggDemographic', 'dim_constituent_demographic', 'IncomeIqPlusZip4', 'keep'),
    ('Model.DimConstituentAggDemographic', 'dim_constituent_demographic', 'LanguageCode', 'keep'),
    ('Model.DimConstituentAggDemographic', 'dim_constituent_demographic', 'Marital', 'keep'),
    ('Model.DimConstituentAggDemographic', 'dim_constituent_demographic', 'SpendexEducation', 'keep'),
    ('Model.DimConstituentAggDemographic', 'dim_constituent_demographic', 'SpendexEducationZip4', 'keep'),
    ('Model.DimConstituentAggDemographic', 'dim_constituent_demographic', 'Education', 'mask'),
    ('Model.DimConstituentAggDemographic', 'dim_constituent_demographic', 'EthnicCode', 'mask'),
    ('Model.DimConstituentAggDemographic', 'dim_constituent_demographic', 'EthnicGroup', 'mask'),
    ('Model.DimConstituentAggDemographic', 'dim_constituent_demographic', 'EthnicIqZip4', 'mask'),
    ('Model.DimConstituentAggDemographic', 'dim_constituent_demographic', 'GrandChildrenIndicator', 'mask'),
    ('Model.DimConstituentAggDemographic', 'dim_constituent_demographic', 'LanguageCode', 'mask'),
    ('Model.DimConstituentAggDemographic', 'dim_constituent_demographic', 'Marital', 'mask'),
    ('Model.DimConstituentAggDemographic', 'dim_constituent_demographic', 'SpendexEducation', 'mask'),
    ('Model.DimAddress', 'dim_address', 'AddressSK', 'keep'),
    ('Model.DimAddress', 'dim_address', 'CityName', 'keep'),
    ('Model.DimAddress', 'dim_address', 'PostalCode', 'keep'),
    ('Model.DimAddress', 'dim_address', 'PostalCodeExtension', 'keep'),
    ('Model.DimAddress', 'dim_address', 'CountryCode', 'keep'),
    ('Model.DimAddress', 'dim_address', 'CountryDescription', 'keep'),
    ('Model.FactConstituentAddress', 'fact_constituent_address', 'ConstituentSK', 'keep'),
    ('Model.FactConstituentAddress', 'fact_constituent_address', 'AddressSK', 'keep'),
    ('Model.FactConstituentAddress', 'fact_constituent_address', 'ConstituentAddressPreferredIndicator', 'keep'),
    ('Model.DimConstituent', 'dim_constituent', 'ConstituentSK', 'keep'),
    ('Model.DimConstituent', 'dim_constituent', 'C360ConstituentNK', 'keep'),
    ('Prospect.DimProspect', 'dim_prospect', 'IndividualFirstName', 'keep'),
    ('Prospect.DimProspect', 'dim_prospect', 'IndividualLastName', 'keep'),
    ('Prospect.DimProspect', 'dim_prospect', 'IndividualFirstName', 'mask'),
    ('Prospect.DimProspect', 'dim_prospect', 'IndividualLastName', 'mask'),
    ('Prospect.DimProspectDemographic', 'dim_prospect_demographic', 'IndividualAge', 'keep'),
    ('Prospect.DimProspectDemographic', 'dim_prospect_demographic', 'IndividualGender', 'keep'),
    ('Prospect.DimProspectDemographic', 'dim_prospect_demographic', 'Individualethnicityidentificationsystemcode', 'keep'),
    ('Prospect.DimProspectDemographic', 'dim_prospect_demographic', 'IndividualEthnicityIdentificationSystemV2Code', 'keep'),
    ('Prospect.DimProspectDemographic', 'dim_prospect_demographic', 'IndividualAIQ_ID', 'keep'),
    ('Prospect.DimProspectDemographic', 'dim_prospect_demographic', 'IndividualInfutorPID', 'keep'),
    ('Prospect.DimProspectDemographic', 'dim_prospect_demographic', 'IndividualAge', 'mask'),
    ('Prospect.DimProspectDemographic', 'dim_prospect_demographic', 'IndividualGender', 'mask')
)
SELECT n.TableName, n.column_name, n.role,
       EXISTS (SELECT 1 FROM information_schema.columns c
               WHERE c.table_name = n.source AND lower(c.column_name) = lower(n.column_name)) AS present,
       n.role <> 'drop' AND NOT EXISTS (SELECT 1 FROM information_schema.columns c
               WHERE c.table_name = n.source AND lower(c.column_name) = lower(n.column_name)) AS blocking
FROM named n
"""


# Expected results: the lookup lines split at commas outside double quotes, enclosing
# quotes removed and doubled quotes made single, the header and blank lines skipped.
TERRITORY_LOOKUP_LOAD_SQL = r"""
WITH body AS (
    SELECT line_no, line FROM territory_csv WHERE line_no > 1 AND trim(line) <> ''
), split AS (
    SELECT line_no, regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,"]*),', 1) AS f FROM body
), fields AS (
    SELECT line_no,
           list_transform(f, lambda x: CASE WHEN x LIKE '"%"' THEN replace(x[2:length(x) - 1], '""', '"') ELSE x END) AS v
    FROM split
)
SELECT CAST(v[1] AS INTEGER) AS TerritoryID, v[2] AS TerritoryCode, v[3] AS TerritoryLabel FROM fields
"""
