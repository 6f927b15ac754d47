"""Single load steps applied alone to an extract, to preview what one step does.

A policy change is easier to review when its one step can be run by itself: which
columns a projection keeps, what a mask policy turns a table into, how the
switch picks the variant, what the audit stamp adds. None of these write the
lake except :func:`parquet_overwrite_sink`, which lands a raw copy of an extract.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.operators.audit import RunTimestamp, add_audit, run_timestamp
from lakeload.operators.columns import drop_columns as drop_step
from lakeload.operators.columns import keep_columns as keep_step
from lakeload.operators.masking import apply_policy, mask_columns as mask_step
from lakeload.operators.sink import read_snapshot, write_snapshot
from lakeload.plans import specs as S
from lakeload.plans import tables as T
from lakeload.plans.loads import lake_root


def keep_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """The address dimension reduced to country code then city, repeats kept."""
    return keep_step(T.read(spark, source_dir, T.ADDRESSES), ["CountryCode", "CityName"], "Model.DimAddress")


def drop_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """The source-system dimension without its row version; a name it lacks is ignored."""
    return drop_step(T.read(spark, source_dir, T.SOURCE_SYSTEMS), ["maxrowversion", "RowVersionV2"])


def mask_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """The email dimension under its mask policy, unwritten."""
    return mask_step(T.read(spark, source_dir, T.EMAILS), S.EMAIL.mask, S.EMAIL.table_name)


def mask_switch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Prospect names under both switch values, tagged with the flag that produced them."""
    names = keep_step(T.read(spark, source_dir, T.PROSPECTS), list(S.PROSPECT.keep), S.PROSPECT.table_name)
    masked = apply_policy(names, S.PROSPECT.mask, "true").select(F.lit("true").alias("flag"), "*")
    clear = apply_policy(names, S.PROSPECT.mask, "false").select(F.lit("false").alias("flag"), "*")
    return masked.unionByName(clear)


def audit_columns(spark: SparkSession, source_dir: str, run_ts: RunTimestamp = None) -> DataFrame:
    """The constituent dimension with the three audit columns of its load appended."""
    return add_audit(
        T.read(spark, source_dir, T.CONSTITUENTS), S.CONSTITUENT.job_name, S.CONSTITUENT.table_name, run_timestamp(run_ts)
    )


# Lake area for raw, untransformed copies of the source extracts.
RAW_AREA = "raw"


def parquet_overwrite_sink(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Land the bridge extract unchanged as ``<root>/raw/fact_constituent_address`` and read it back."""
    root = lake_root(spark, root)
    write_snapshot(T.read(spark, source_dir, T.BRIDGE), root, RAW_AREA, T.BRIDGE)
    return read_snapshot(spark, root, RAW_AREA, T.BRIDGE)


KEEP_COLUMNS_SQL = "SELECT CountryCode, CityName FROM dim_address"

DROP_COLUMNS_SQL = """
SELECT SourceSK, SourceName, SourceSystemCode, IsActive, ETLModifiedDate::TIMESTAMP AS ETLModifiedDate FROM dim_source
"""

MASK_COLUMNS_SQL = """
SELECT EmailAddressSK, 'masked' AS EmailAddressNK, 'masked' AS ProspectID, 'masked' AS CEREmailID,
       ConstituentSK, SourceSK, Segment, EmailStatus, maxrowversion, ETLModifiedDate::TIMESTAMP AS ETLModifiedDate
FROM dim_email_address
"""

MASK_SWITCH_SQL = """
SELECT 'true' AS flag, 'masked@masked.com' AS IndividualFirstName, 'masked@masked.com' AS IndividualLastName
FROM dim_prospect
UNION ALL
SELECT 'false', IndividualFirstName, IndividualLastName FROM dim_prospect
"""

PARQUET_OVERWRITE_SINK_SQL = """
SELECT ConstituentSK, AddressSK, ConstituentAddressPreferredIndicator, LinkStatus,
       ETLModifiedDate::TIMESTAMP AS ETLModifiedDate
FROM fact_constituent_address
"""
