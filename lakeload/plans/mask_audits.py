"""Audits that check what masking did, and what it left in clear.

Masking in this lake is partial by design: only the columns a policy lists are
replaced. These audits run the masked loads, read the snapshots back and prove
three things: every masked value is its token, masked and clear snapshots agree
outside the masked columns, and no email-shaped value is left in a clear string
column of a masked run. A fourth report lists the type changes masking causes.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, StringType, StructField, StructType

from lakeload.functions.text import email_like
from lakeload.operators.audit import AUDIT_COLUMNS, RunTimestamp, run_timestamp
from lakeload.plans import specs as S
from lakeload.plans.loads import build_load, lake_root, load_table, read_table_snapshot
from lakeload.sources.base import TableSource
from lakeload.sources.extracts import ParquetExtracts

MASK_ON = "true"
MASK_OFF = "false"


def write_masked(spark: SparkSession, source: TableSource, root: str, specs, run_ts: RunTimestamp = None) -> None:
    """Write the masked snapshot of each table under ``root``."""
    ts = run_timestamp(run_ts)
    for spec in specs:
        load_table(spark, source, spec, root, MASK_ON, ts)


def leak_audit(spark: SparkSession, root: str, specs=S.MASKABLE_TABLES) -> DataFrame:
    """Count, per masked column of the snapshots under ``root``, the rows that are not exactly its token.

    Nothing is written, so it tells whether a lake that is already there is masked.
    """
    parts = []
    for spec in specs:
        snap = read_table_snapshot(spark, root, spec)
        names = list(spec.mask)
        aggs = [F.count(F.lit(1)).alias("row_count")]
        aggs += [
            F.count_if(F.col(c).isNull() | (F.col(c).cast("string") != F.lit(spec.mask[c]))).alias(f"_m{i}")
            for i, c in enumerate(names)
        ]
        structs = [
            F.struct(
                F.lit(c).alias("column_name"),
                F.lit(spec.mask[c]).alias("token"),
                F.col(f"_m{i}").alias("mismatch_count"),
            )
            for i, c in enumerate(names)
        ]
        parts.append(
            snap.agg(*aggs)
            .select(F.lit(spec.table_name).alias("TableName"), "row_count", F.inline(F.array(*structs)))
            .select("TableName", "column_name", "token", "row_count", "mismatch_count")
        )
    return reduce(DataFrame.unionAll, parts)


def masked_snapshot_leak_audit(spark: SparkSession, source_dir: str, root: str | None = None, run_ts: RunTimestamp = None) -> DataFrame:
    """Prove that every masked column of the four masked snapshots holds only its token."""
    root = lake_root(spark, root)
    write_masked(spark, ParquetExtracts(source_dir), root, S.MASKABLE_TABLES, run_ts)
    return leak_audit(spark, root)


def pii_scan(spark: SparkSession, root: str, specs=S.ALL_TABLES) -> DataFrame:
    """Count email-shaped values in each clear string column of the snapshots under ``root``.

    Only string columns that are neither masked nor audit columns are scanned, and Catalyst
    prunes the rest out of the read.
    """
    parts = []
    for spec in specs:
        snap = read_table_snapshot(spark, root, spec)
        skip = {c.lower() for c in spec.mask} | {c.lower() for c in AUDIT_COLUMNS}
        cols = [f.name for f in snap.schema.fields if isinstance(f.dataType, StringType) and f.name.lower() not in skip]
        if not cols:
            continue
        aggs = []
        for i, c in enumerate(cols):
            aggs += [F.count(F.col(c)).alias(f"_n{i}"), F.count_if(email_like(F.col(c))).alias(f"_e{i}")]
        structs = [
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"_n{i}").alias("value_count"),
                F.col(f"_e{i}").alias("email_like_count"),
            )
            for i, c in enumerate(cols)
        ]
        parts.append(
            snap.agg(*aggs).select(F.lit(spec.table_name).alias("TableName"), F.inline(F.array(*structs)))
        )
    return reduce(DataFrame.unionAll, parts)


def masked_snapshot_pii_scan(spark: SparkSession, source_dir: str, root: str | None = None, run_ts: RunTimestamp = None) -> DataFrame:
    """Email-shaped values left in the clear string columns of a masked run's snapshots."""
    root = lake_root(spark, root)
    write_masked(spark, ParquetExtracts(source_dir), root, S.ALL_TABLES, run_ts)
    return pii_scan(spark, root)


TYPE_REPORT_SCHEMA = StructType(
    [
        StructField("TableName", StringType(), False),
        StructField("column_name", StringType(), False),
        StructField("position", IntegerType(), False),
        StructField("clear_type", StringType(), False),
        StructField("masked_type", StringType(), False),
        StructField("changed", BooleanType(), False),
    ]
)


def type_change_report(spark: SparkSession, source: TableSource, specs=S.MASKABLE_TABLES) -> DataFrame:
    """Each output column's type in the clear and the masked snapshot of every maskable load.

    Only the two plans are resolved; Parquet keeps these types on the round trip,
    so no data needs to be written to know them. The result is sized by the
    catalog's columns, not by the tables.
    """
    ts = run_timestamp(None)
    rows = []
    for spec in specs:
        df = source.read(spark, spec.source)
        clear = build_load(df, spec, MASK_OFF, ts).schema.fields
        masked = build_load(df, spec, MASK_ON, ts).schema.fields
        for pos, (c, m) in enumerate(zip(clear, masked), start=1):
            ct, mt = c.dataType.simpleString(), m.dataType.simpleString()
            rows.append((spec.table_name, c.name, pos, ct, mt, ct != mt))
    return spark.createDataFrame(rows, TYPE_REPORT_SCHEMA)


def mask_type_change_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Column types of the four maskable loads, clear against masked."""
    return type_change_report(spark, ParquetExtracts(source_dir))


def snapshot_agreement(spark: SparkSession, source: TableSource, root: str, run_ts: RunTimestamp = None, specs=S.MASKABLE_TABLES) -> DataFrame:
    """Load each maskable table masked and clear under one run timestamp and compare the rest.

    The masked columns are dropped from both snapshots and the remainders are
    compared as multisets: each distinct remainder row is counted +1 per clear copy
    and -1 per masked copy in one grouping (nulls equal), and the positive
    balances are the clear rows left unmatched. The grouping is combined on the map
    side, so a remainder shared by every row (as when all kept columns are masked)
    never gathers in one task.
    """
    ts = run_timestamp(run_ts)
    parts = []
    for spec in specs:
        masked_root, clear_root = f"{root}/masked", f"{root}/clear"
        load_table(spark, source, spec, masked_root, MASK_ON, ts)
        load_table(spark, source, spec, clear_root, MASK_OFF, ts)
        masked = read_table_snapshot(spark, masked_root, spec).drop(*spec.mask)
        clear = read_table_snapshot(spark, clear_root, spec).drop(*spec.mask)
        balance = (
            clear.withColumn("_side", F.lit(1))
            .unionByName(masked.withColumn("_side", F.lit(-1)))
            .groupBy(*clear.columns)
            .agg(
                F.count_if(F.col("_side") == -1).alias("_masked"),
                F.count_if(F.col("_side") == 1).alias("_clear"),
                F.sum("_side").alias("_balance"),
            )
        )
        parts.append(
            balance.agg(
                F.lit(spec.table_name).alias("TableName"),
                F.coalesce(F.sum("_masked"), F.lit(0)).cast("bigint").alias("masked_rows"),
                F.coalesce(F.sum("_clear"), F.lit(0)).cast("bigint").alias("clear_rows"),
                F.lit(len(clear.columns)).cast("int").alias("compared_columns"),
                F.coalesce(F.sum(F.greatest(F.col("_balance"), F.lit(0))), F.lit(0)).cast("bigint").alias("unmatched_rows"),
            )
        )
    return reduce(DataFrame.unionAll, parts)


def masked_clear_snapshot_agreement(spark: SparkSession, source_dir: str, root: str | None = None, run_ts: RunTimestamp = None) -> DataFrame:
    """Check that masked and clear snapshots of one run differ only in the masked columns."""
    return snapshot_agreement(spark, ParquetExtracts(source_dir), lake_root(spark, root), run_ts)


# Expected results: a correct masked load leaves no value other than its token.
MASKED_SNAPSHOT_LEAK_AUDIT_SQL = """
SELECT t.TableName, t.column_name, t.token, n.row_count, 0::BIGINT AS mismatch_count
FROM (VALUES
    ('Model.DimEmailAddress', 'EmailAddressNK', 'masked', 'e'),
    ('Model.DimEmailAddress', 'ProspectID', 'masked', 'e'),
    ('Model.DimEmailAddress', 'CEREmailID', 'masked', 'e'),
    ('Model.DimConstituentAggDemographic', 'Education', 'masked', 'd'),
    ('Model.DimConstituentAggDemographic', 'EthnicCode', 'masked', 'd'),
    ('Model.DimConstituentAggDemographic', 'EthnicGroup', 'masked', 'd'),
    ('Model.DimConstituentAggDemographic', 'EthnicIqZip4', 'masked', 'd'),
    ('Model.DimConstituentAggDemographic', 'GrandChildrenIndicator', 'masked', 'd'),
    ('Model.DimConstituentAggDemographic', 'LanguageCode', 'masked', 'd'),
    ('Model.DimConstituentAggDemographic', 'Marital', 'masked', 'd'),
    ('Model.DimConstituentAggDemographic', 'SpendexEducation', 'masked', 'd'),
    ('Prospect.DimProspect', 'IndividualFirstName', 'masked@masked.com', 'p'),
    ('Prospect.DimProspect', 'IndividualLastName', 'masked@masked.com', 'p'),
    ('Prospect.DimProspectDemographic', 'IndividualAge', '-1', 'q'),
    ('Prospect.DimProspectDemographic', 'IndividualGender', 'masked', 'q')
) AS t(TableName, column_name, token, src)
JOIN (
    SELECT 'e' AS src, count(*) AS row_count FROM dim_email_address
    UNION ALL SELECT 'd', count(*) FROM dim_constituent_demographic
    UNION ALL SELECT 'p', count(*) FROM dim_prospect
    UNION ALL SELECT 'q', count(*) FROM dim_prospect_demographic
) AS n USING (src)
"""

# Expected results: both snapshots keep every source row and agree outside the masked columns.
MASKED_CLEAR_SNAPSHOT_AGREEMENT_SQL = """
SELECT 'Model.DimEmailAddress' AS TableName, count(*) AS masked_rows, count(*) AS clear_rows,
       10 AS compared_columns, 0::BIGINT AS unmatched_rows FROM dim_email_address
UNION ALL SELECT 'Model.DimConstituentAggDemographic', count(*), count(*), 16, 0 FROM dim_constituent_demographic
UNION ALL SELECT 'Prospect.DimProspect', count(*), count(*), 3, 0 FROM dim_prospect
UNION ALL SELECT 'Prospect.DimProspectDemographic', count(*), count(*), 7, 0 FROM dim_prospect_demographic
"""

_EMAIL_SHAPE_SQL = r"regexp_matches(trim({c}), '^[^@\s]+@[^@\s]+\.[^@\s]+$')"

# Expected results: the clear string columns of a masked run, counted straight from the sources.
MASKED_SNAPSHOT_PII_SCAN_SQL = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS TableName, '{col}' AS column_name, count({col}) AS value_count, "
    f"count(*) FILTER (WHERE {_EMAIL_SHAPE_SQL.format(c=col)}) AS email_like_count FROM {source}"
    for table, source, col in (
        (S.SOURCE.table_name, "dim_source", "SourceName"),
        (S.SOURCE.table_name, "dim_source", "SourceSystemCode"),
        ("Model.DimEmailAddress", "dim_email_address", "Segment"),
        ("Model.DimEmailAddress", "dim_email_address", "EmailStatus"),
        ("Model.DimConstituentAggDemographic", "dim_constituent_demographic", "IncomeIqPlusDisplay"),
        ("Model.DimConstituentAggDemographic", "dim_constituent_demographic", "IncomeIqPlusDisplayZip4"),
        ("Model.DimAddress", "dim_address", "CityName"),
        ("Model.DimAddress", "dim_address", "PostalCode"),
        ("Model.DimAddress", "dim_address", "PostalCodeExtension"),
        ("Model.DimAddress", "dim_address", "CountryCode"),
        ("Model.DimAddress", "dim_address", "CountryDescription"),
        ("Model.DimConstituent", "dim_constituent", "C360ConstituentNK"),
        ("Prospect.DimProspectDemographic", "dim_prospect_demographic", "Individualethnicityidentificationsystemcode"),
        ("Prospect.DimProspectDemographic", "dim_prospect_demographic", "IndividualEthnicityIdentificationSystemV2Code"),
        ("Prospect.DimProspectDemographic", "dim_prospect_demographic", "IndividualInfutorPID"),
    )
)


# Expected results: each maskable load's output columns with their types from the source
# schemas; a masked column becomes a string, audit columns are fixed.
MASK_TYPE_CHANGE_REPORT_SQL = """
WITH output(TableName, source, column_name, position, masked) AS (VALUES
    ('Model.DimEmailAddress', 'dim_email_address', 'EmailAddressSK', 1, false),
    ('Model.DimEmailAddress', 'dim_email_address', 'EmailAddressNK', 2, true),
    ('Model.DimEmailAddress', 'dim_email_address', 'ProspectID', 3, true),
    ('Model.DimEmailAddress', 'dim_email_address', 'CEREmailID', 4, true),
    ('Model.DimEmailAddress', 'dim_email_address', 'ConstituentSK', 5, false),
    ('Model.DimEmailAddress', 'dim_email_address', 'SourceSK', 6, false),
    ('Model.DimEmailAddress', 'dim_email_address', 'Segment', 7, false),
    ('Model.DimEmailAddress', 'dim_email_address', 'EmailStatus', 8, false),
    ('Model.DimEmailAddress', 'dim_email_address', 'maxrowversion', 9, false),
    ('Model.DimEmailAddress', 'dim_email_address', 'ETLModifiedDate', 10, false),
    ('Model.DimConstituentAggDemographic', 'dim_constituent_demographic', 'Age', 1, false),
    ('Model.DimConstituentAggDemographic', 'dim_constituent_demographic', 'ChildrenInterestsIndicator', 2, false),
    ('Model.DimConstituentAggDemographic', 'dim_constituent_demographic', 'Education', 3, true),
    ('Model.DimConstituentAggDemographic', 'dim_constituent_demographic', 'EthnicCode', 4, true),
    ('Model.DimConstituentAggDemographic', 'dim_constituent_demographic', 'EthnicGroup', 5, true),
    ('Model.DimConstituentAggDemographic', 'dim_constituent_demographic', 'EthnicIq', 6, false),
    ('Model.DimConstituentAggDemographic', 'dim_constituent_demographic', 'EthnicIqZip4', 7, true),
    ('Model.DimConstituentAggDemographic', 'dim_constituent_demographic', 'GrandChildrenIndicator', 8, true),
    ('Model.DimConstituentAggDemographic', 'dim_constituent_demographic', 'HomeToIncomeRatio', 9, false),
    ('Model.DimConstituentAggDemographic', 'dim_constituent_demographic', 'HomeToIncomeRatioZip4', 10, false),
    ('Model.DimConstituentAggDemographic', 'dim_constituent_demographic', 'IncomeChangeIn12Month', 11, false),
    ('Model.DimConstituentAggDemographic', 'dim_constituent_demographic', 'IncomeIqPlus', 12, false),
    ('Model.DimConstituentAggDemographic', 'dim_constituent_demographic', 'IncomeIqPlusDisplay', 13, false),
    ('Model.DimConstituentAggDemographic', 'dim_constituent_demographic', 'IncomeIqPlusDisplayZip4', 14, false),
    ('Model.DimConstituentAggDemographic', 'dim_constituent_demographic', 'IncomeIqPlusRatio', 15, false),
    ('Model.DimConstituentAggDemographic', 'dim_constituent_demographic', 'IncomeIqPlusRatioZip4', 16, false),
    ('Model.DimConstituentAggDemographic', 'dim_constituent_demographic', 'IncomeIqPlusZip4', 17, false),
    ('Model.DimConstituentAggDemographic', 'dim_constituent_demographic', 'LanguageCode', 18, true),
    ('Model.DimConstituentAggDemographic', 'dim_constituent_demographic', 'Marital', 19, true),
    ('Model.DimConstituentAggDemographic', 'dim_constituent_demographic', 'SpendexEducation', 20, true),
    ('Model.DimConstituentAggDemographic', 'dim_constituent_demographic', 'SpendexEducationZip4', 21, false),
    ('Prospect.DimProspect', 'dim_prospect', 'IndividualFirstName', 1, true),
    ('Prospect.DimProspect', 'dim_prospect', 'IndividualLastName', 2, true),
    ('Prospect.DimProspectDemographic', 'dim_prospect_demographic', 'IndividualAge', 1, true),
    ('Prospect.DimProspectDemographic', 'dim_prospect_demographic', 'IndividualGender', 2, true),
    ('Prospect.DimProspectDemographic', 'dim_prospect_demographic', 'Individualethnicityidentificationsystemcode', 3, false),
    ('Prospect.DimProspectDemographic', 'dim_prospect_demographic', 'IndividualEthnicityIdentificationSystemV2Code', 4, false),
    ('Prospect.DimProspectDemographic', 'dim_prospect_demographic', 'IndividualAIQ_ID', 5, false),
    ('Prospect.DimProspectDemographic', 'dim_prospect_demographic', 'IndividualInfutorPID', 6, false)
), typed AS (
    SELECT o.TableName, o.column_name, o.position, o.masked,
           CASE c.data_type
               WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string'
               WHEN 'BOOLEAN' THEN 'boolean' WHEN 'DOUBLE' THEN 'double' WHEN 'BLOB' THEN 'binary'
               WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' ELSE lower(c.data_type) END AS clear_type
    FROM output o JOIN information_schema.columns c
      ON c.table_name = o.source AND lower(c.column_name) = lower(o.column_name)
), audit AS (
    SELECT t.TableName, a.column_name, t.width + a.k AS position, false AS masked, a.clear_type
    FROM (SELECT TableName, max(position) AS width FROM output GROUP BY TableName) t,
         (VALUES ('JobName', 1, 'string'), ('JobRunDate', 2, 'timestamp'), ('TableName', 3, 'string')) AS a(column_name, k, clear_type)
)
SELECT TableName, column_name, CAST(position AS INTEGER) AS position, clear_type,
       CASE WHEN masked THEN 'string' ELSE clear_type END AS masked_type,
       masked AND clear_type <> 'string' AS changed
FROM (SELECT * FROM typed UNION ALL SELECT * FROM audit)
"""
