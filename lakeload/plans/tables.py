"""Names of the source tables as their extracts are stored, and a reader for them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeload.sources.extracts import ParquetExtracts

SOURCE_SYSTEMS = "dim_source"
EMAILS = "dim_email_address"
DEMOGRAPHICS = "dim_constituent_demographic"
ADDRESSES = "dim_address"
BRIDGE = "fact_constituent_address"
CONSTITUENTS = "dim_constituent"
PROSPECTS = "dim_prospect"
PROSPECT_DEMOGRAPHICS = "dim_prospect_demographic"
TERRITORY_LINES = "territory_csv"
PROSPECT_CONTACTS = "prospect_contact"
FORMER_NAMES = "constituent_former_name"

# The eight source tables of the two nightly jobs, in load order.
SOURCE_TABLES = (
    SOURCE_SYSTEMS,
    EMAILS,
    DEMOGRAPHICS,
    ADDRESSES,
    BRIDGE,
    CONSTITUENTS,
    PROSPECTS,
    PROSPECT_DEMOGRAPHICS,
)


def read(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One source table from a folder of extracts."""
    return ParquetExtracts(source_dir).table(spark, name)
