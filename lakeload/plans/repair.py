"""A repaired constituent-address bridge: merged records, one row per link, one preferred address, orphans set aside.

Links are counted by pair before anything is joined, so repeated rows and a placeholder constituent shrink to a few
rows. Duplicates are looked up by key, never paired with each other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.functions.text import normalise_upper
from lakeload.operators.sink import read_snapshot, write_snapshot
from lakeload.operators.skew import lookup_join
from lakeload.plans import specs as S
from lakeload.plans import tables as T
from lakeload.plans.bridge import PREF, A, C
from lakeload.plans.loads import lake_root
from lakeload.plans.matching import PLACEHOLDER_CONSTITUENT

REPAIRED_TABLE = "ConstituentAddressRepaired"
QUARANTINE_TABLE = "ConstituentAddressQuarantine"


def merged_keys(rows: DataFrame, key: str, same: F.Column) -> DataFrame:
    """Every ``key`` with the smallest key among the rows whose ``same`` value is equal (``merged``); a null merges with nothing."""
    rows = rows.select(key, same.alias("same"))
    smallest = rows.where("same IS NOT NULL").groupBy("same").agg(F.min(key).alias("merged"))
    return lookup_join(rows, smallest, "same", "left").select(key, F.coalesce("merged", key).alias("merged"))


def merged_constituents(constituents: DataFrame) -> DataFrame:
    """Constituents under the same natural key, exactly as stored, are one; the placeholder stays alone."""
    natural = F.col("C360ConstituentNK")
    return merged_keys(constituents, C, F.when((natural != "") & (F.col(C) != PLACEHOLDER_CONSTITUENT), natural))


def merged_addresses(addresses: DataFrame) -> DataFrame:
    """Addresses that agree but for case and surrounding blanks are one; a street and a postal code are required."""
    street, city, postal, country = (normalise_upper(c) for c in ("StreetLine", "CityName", "PostalCode", "CountryCode"))
    whole = F.struct(street.alias("street"), city.alias("city"), postal.alias("postal"), country.alias("country"))
    return merged_keys(addresses, A, F.when(street.isNotNull() & postal.isNotNull(), whole))


def orphan_rows(bridge: DataFrame, constituents: DataFrame, addresses: DataFrame) -> DataFrame:
    """Bridge rows, unchanged, whose constituent or address is missing from its dimension or null."""
    known = bridge.join(constituents.select(C), C, "left_semi")
    return bridge.join(constituents.select(C), C, "left_anti").unionByName(known.join(addresses.select(A), A, "left_anti")).select(bridge.columns)


def repaired_links(bridge: DataFrame, constituents: DataFrame, addresses: DataFrame) -> DataFrame:
    """One row per constituent and address after merging: the links behind it (``source_rows``) and whether it is preferred.

    A constituent prefers its smallest address among those with a true flag on any row, or none.
    """
    links = bridge.groupBy(C, A).agg(F.count(F.lit(1)).alias("source_rows"), F.max(F.coalesce(PREF, F.lit(False))).alias("flagged"))
    links = lookup_join(links, merged_constituents(constituents), C).select(F.col("merged").alias(C), A, "source_rows", "flagged")
    links = lookup_join(links, merged_addresses(addresses), A).select(C, F.col("merged").alias(A), "source_rows", "flagged")
    pairs = links.groupBy(C, A).agg(F.sum("source_rows").alias("source_rows"), F.max("flagged").alias("flagged"))
    preferred = pairs.where("flagged").groupBy(C).agg(F.min(A).alias("preferred"))
    is_preferred = F.coalesce(F.col(A) == F.col("preferred"), F.lit(False))
    return lookup_join(pairs, preferred, C, "left").select(C, A, is_preferred.alias(PREF), "source_rows")


def bridge_repair_load(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Publish the repaired bridge and the quarantined links as lake tables; return the repaired one, read back."""
    root = lake_root(spark, root)
    bridge, constituents, addresses = (T.read(spark, source_dir, name) for name in (T.BRIDGE, T.CONSTITUENTS, T.ADDRESSES))
    write_snapshot(orphan_rows(bridge, constituents, addresses), root, S.WAREHOUSE_AREA, QUARANTINE_TABLE, staged=True)
    write_snapshot(repaired_links(bridge, constituents, addresses), root, S.WAREHOUSE_AREA, REPAIRED_TABLE, staged=True)
    return read_snapshot(spark, root, S.WAREHOUSE_AREA, REPAIRED_TABLE)


BRIDGE_REPAIR_LOAD_SQL = """
WITH c AS (
  SELECT ConstituentSK AS k, CASE WHEN C360ConstituentNK <> '' AND ConstituentSK <> 1
    THEN min(ConstituentSK) FILTER (ConstituentSK <> 1) OVER (PARTITION BY C360ConstituentNK) ELSE ConstituentSK END AS merged
  FROM dim_constituent),
n AS (
  SELECT AddressSK AS k, nullif(upper(trim(StreetLine)), '') AS s, nullif(upper(trim(CityName)), '') AS t,
    nullif(upper(trim(PostalCode)), '') AS p, nullif(upper(trim(CountryCode)), '') AS u
  FROM dim_address),
a AS (SELECT k, CASE WHEN s IS NULL OR p IS NULL THEN k ELSE min(k) OVER (PARTITION BY s, t, p, u) END AS merged FROM n),
links AS (
  SELECT c.merged AS ConstituentSK, a.merged AS AddressSK, count(*) AS source_rows,
    coalesce(bool_or(ConstituentAddressPreferredIndicator), false) AS flagged
  FROM fact_constituent_address f JOIN c ON c.k = f.ConstituentSK JOIN a ON a.k = f.AddressSK GROUP BY 1, 2)
SELECT ConstituentSK, AddressSK,
  coalesce(AddressSK = min(AddressSK) FILTER (flagged) OVER (PARTITION BY ConstituentSK), false) AS ConstituentAddressPreferredIndicator,
  source_rows
FROM links
"""
