"""Queries over the constituent-to-address bridge.

The bridge is the largest table, and its keys are skewed: a placeholder
constituent can hold a large share of all rows, and the same pair can repeat
thousands of times. Every query therefore collapses repeated pairs first with a
grouping that Spark pre-aggregates on the map side, so a hot key shrinks to one
row per distinct pair before any join sees it. Joins against the dimensions are
left to Catalyst and adaptive execution: small dimensions are broadcast when their
measured size allows it, and skewed join partitions are split at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeload.functions.text import normalise_upper
from lakeload.operators.skew import lookup_join
from lakeload.plans import tables as T

C = "ConstituentSK"
A = "AddressSK"
PREF = "ConstituentAddressPreferredIndicator"


def distinct_pairs(bridge: DataFrame) -> DataFrame:
    """Distinct (constituent, address) pairs with a non-null address, and whether any row flags it preferred.

    A null flag counts as not preferred.
    """
    return (
        bridge.where(F.col(A).isNotNull())
        .groupBy(C, A)
        .agg(F.max(F.coalesce(F.col(PREF), F.lit(False))).alias("preferred"))
    )


def address_links(bridge: DataFrame, addresses: DataFrame) -> DataFrame:
    """Links: distinct pairs whose address exists in the address dimension."""
    return distinct_pairs(bridge).join(addresses.select(A), A, "left_semi")


# --- constituent_preferred_address -------------------------------------------------

def preferred_address(constituents: DataFrame, bridge: DataFrame, addresses: DataFrame) -> DataFrame:
    """Each constituent's preferred address: the smallest preferred linked address, with its city,
    postal code and country, and how many preferred addresses it has."""
    addr = addresses.select(A, "CityName", "PostalCode", "CountryCode")
    links = distinct_pairs(bridge).where(F.col("preferred")).join(addr, A, "inner")
    chosen = links.groupBy(C).agg(
        F.count(F.lit(1)).alias("preferred_count"),
        F.min(F.struct(A, "CityName", "PostalCode", "CountryCode")).alias("best"),
    )
    return constituents.select(C, "C360ConstituentNK").join(chosen, C, "left").select(
        C,
        "C360ConstituentNK",
        F.col("best.AddressSK").alias(A),
        F.col("best.CityName").alias("CityName"),
        F.col("best.PostalCode").alias("PostalCode"),
        F.col("best.CountryCode").alias("CountryCode"),
        F.coalesce(F.col("preferred_count"), F.lit(0)).cast("bigint").alias("preferred_count"),
    )


def constituent_preferred_address(spark: SparkSession, source_dir: str) -> DataFrame:
    """Resolve each constituent's preferred mailing address through the bridge."""
    return preferred_address(
        T.read(spark, source_dir, T.CONSTITUENTS),
        T.read(spark, source_dir, T.BRIDGE),
        T.read(spark, source_dir, T.ADDRESSES),
    )


CONSTITUENT_PREFERRED_ADDRESS_SQL = """
WITH links AS (
    SELECT f.ConstituentSK, f.AddressSK,
           bool_or(coalesce(f.ConstituentAddressPreferredIndicator, false)) AS preferred
    FROM fact_constituent_address f
    WHERE f.AddressSK IN (SELECT AddressSK FROM dim_address)
    GROUP BY f.ConstituentSK, f.AddressSK
), pref AS (
    SELECT ConstituentSK, count(*) AS preferred_count, min(AddressSK) AS AddressSK
    FROM links WHERE preferred GROUP BY ConstituentSK
)
SELECT c.ConstituentSK, c.C360ConstituentNK, p.AddressSK, a.CityName, a.PostalCode, a.CountryCode,
       coalesce(p.preferred_count, 0) AS preferred_count
FROM dim_constituent c
LEFT JOIN pref p ON c.ConstituentSK = p.ConstituentSK
LEFT JOIN dim_address a ON a.AddressSK = p.AddressSK
"""


# --- bridge_orphan_links -----------------------------------------------------------

def orphan_links(bridge: DataFrame, constituents: DataFrame, addresses: DataFrame) -> DataFrame:
    """Distinct bridge pairs whose constituent is unknown or whose address is null or unknown.

    The pairs are counted once and looked up in both key lists. Repeated dimension keys
    cannot duplicate a pair, and a constituent that holds most pairs is split at run time.
    """
    counts = bridge.groupBy(C, A).agg(F.count(F.lit(1)).alias("row_count"))
    known_c = constituents.select(C).distinct().withColumn("known_constituent", F.lit(True))
    known_a = addresses.select(A).distinct().withColumn("known_address", F.lit(True))
    pairs = lookup_join(lookup_join(counts, known_c, C, "left"), known_a, A, "left")
    return pairs.select(
        C,
        A,
        F.col("known_constituent").isNull().alias("missing_constituent"),
        F.col("known_address").isNull().alias("missing_address"),
        "row_count",
    ).where("missing_constituent OR missing_address")


def bridge_orphan_links(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bridge links that point to a missing constituent or a missing or null address."""
    return orphan_links(
        T.read(spark, source_dir, T.BRIDGE),
        T.read(spark, source_dir, T.CONSTITUENTS),
        T.read(spark, source_dir, T.ADDRESSES),
    )


BRIDGE_ORPHAN_LINKS_SQL = """
WITH pairs AS (
    SELECT ConstituentSK, AddressSK, count(*) AS row_count
    FROM fact_constituent_address GROUP BY ConstituentSK, AddressSK
)
SELECT p.ConstituentSK, p.AddressSK,
       p.ConstituentSK NOT IN (SELECT ConstituentSK FROM dim_constituent) AS missing_constituent,
       (p.AddressSK IS NULL OR p.AddressSK NOT IN (SELECT AddressSK FROM dim_address)) AS missing_address,
       p.row_count
FROM pairs p
WHERE p.ConstituentSK NOT IN (SELECT ConstituentSK FROM dim_constituent)
   OR p.AddressSK IS NULL OR p.AddressSK NOT IN (SELECT AddressSK FROM dim_address)
"""


# --- preferred_address_conflicts ---------------------------------------------------

def preferred_conflicts(bridge: DataFrame) -> DataFrame:
    """Constituents whose distinct linked addresses carry no preferred flag or more than one."""
    per = distinct_pairs(bridge).groupBy(C).agg(
        F.count(F.lit(1)).alias("link_count"),
        F.count_if(F.col("preferred")).alias("preferred_count"),
    )
    return per.where(F.col("preferred_count") != 1).select(C, "link_count", "preferred_count")


def preferred_address_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Constituents whose links carry no preferred address or more than one."""
    return preferred_conflicts(T.read(spark, source_dir, T.BRIDGE))


PREFERRED_ADDRESS_CONFLICTS_SQL = """
WITH pairs AS (
    SELECT ConstituentSK, AddressSK,
           bool_or(coalesce(ConstituentAddressPreferredIndicator, false)) AS preferred
    FROM fact_constituent_address WHERE AddressSK IS NOT NULL
    GROUP BY ConstituentSK, AddressSK
)
SELECT ConstituentSK, count(*) AS link_count, count(*) FILTER (WHERE preferred) AS preferred_count
FROM pairs GROUP BY ConstituentSK
HAVING count(*) FILTER (WHERE preferred) <> 1
"""


# --- constituents_per_country and top_constituent_cities ----------------------------

def _geo_links(bridge: DataFrame, addresses: DataFrame, constituents: DataFrame) -> DataFrame:
    """Links of known constituents to existing addresses, with normalised city and country."""
    addr = addresses.select(
        A,
        normalise_upper("CityName").alias("city"),
        normalise_upper("CountryCode").alias("country"),
    )
    pairs = bridge.where(F.col(A).isNotNull()).select(C, A).distinct()
    return pairs.join(constituents.select(C), C, "left_semi").join(addr, A, "inner")


def country_rollup(bridge: DataFrame, addresses: DataFrame, constituents: DataFrame) -> DataFrame:
    """Distinct linked constituents and addresses per normalised country code."""
    return (
        _geo_links(bridge, addresses, constituents)
        .groupBy(F.col("country").alias("CountryCode"))
        .agg(
            F.count_distinct(C).alias("constituent_count"),
            F.count_distinct(A).alias("address_count"),
        )
    )


def constituents_per_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count constituents and addresses per country through the bridge."""
    return country_rollup(
        T.read(spark, source_dir, T.BRIDGE),
        T.read(spark, source_dir, T.ADDRESSES),
        T.read(spark, source_dir, T.CONSTITUENTS),
    )


_GEO_LINKS_SQL = """
WITH links AS (
    SELECT DISTINCT f.ConstituentSK, f.AddressSK
    FROM fact_constituent_address f
    WHERE f.AddressSK IS NOT NULL
      AND f.ConstituentSK IN (SELECT ConstituentSK FROM dim_constituent)
), geo AS (
    SELECT l.ConstituentSK, l.AddressSK,
           nullif(upper(trim(a.CityName)), '') AS city,
           nullif(upper(trim(a.CountryCode)), '') AS country
    FROM links l JOIN dim_address a ON a.AddressSK = l.AddressSK
)
"""

CONSTITUENTS_PER_COUNTRY_SQL = _GEO_LINKS_SQL + """
SELECT country AS CountryCode, count(DISTINCT ConstituentSK) AS constituent_count,
       count(DISTINCT AddressSK) AS address_count
FROM geo GROUP BY country
"""


def top_cities(bridge: DataFrame, addresses: DataFrame, constituents: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` normalised cities with the most distinct linked constituents."""
    per_city = (
        _geo_links(bridge, addresses, constituents)
        .where(F.col("city").isNotNull())
        .groupBy(F.col("city").alias("CityName"))
        .agg(F.count_distinct(C).alias("constituent_count"))
    )
    order = [F.col("constituent_count").desc(), F.col("CityName").asc()]
    # The limit runs first as a top-k per partition; the window then ranks k rows only.
    top = per_city.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("city_rank"),
        "CityName",
        "constituent_count",
    )


def top_constituent_cities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top 20 cities by number of linked constituents."""
    return top_cities(
        T.read(spark, source_dir, T.BRIDGE),
        T.read(spark, source_dir, T.ADDRESSES),
        T.read(spark, source_dir, T.CONSTITUENTS),
    )


TOP_CONSTITUENT_CITIES_SQL = _GEO_LINKS_SQL + """
, per_city AS (
    SELECT city AS CityName, count(DISTINCT ConstituentSK) AS constituent_count
    FROM geo WHERE city IS NOT NULL GROUP BY city
)
SELECT CAST(row_number() OVER (ORDER BY constituent_count DESC, CityName ASC) AS INTEGER) AS city_rank,
       CityName, constituent_count
FROM per_city
ORDER BY constituent_count DESC, CityName ASC
LIMIT 20
"""


# --- addresses_per_constituent -----------------------------------------------------

def address_count_distribution(bridge: DataFrame) -> DataFrame:
    """How many constituents have each number of distinct (non-null) addresses."""
    per = bridge.where(F.col(A).isNotNull()).select(C, A).distinct().groupBy(C).agg(
        F.count(F.lit(1)).alias("address_count")
    )
    return per.groupBy("address_count").agg(
        F.count(F.lit(1)).alias("constituent_count"), F.max(C).alias("max_constituent")
    )


def addresses_per_constituent(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distribution of distinct addresses per constituent."""
    return address_count_distribution(T.read(spark, source_dir, T.BRIDGE))


ADDRESSES_PER_CONSTITUENT_SQL = """
WITH per AS (
    SELECT ConstituentSK, count(DISTINCT AddressSK) AS address_count
    FROM fact_constituent_address WHERE AddressSK IS NOT NULL GROUP BY ConstituentSK
)
SELECT address_count, count(*) AS constituent_count, max(ConstituentSK) AS max_constituent
FROM per GROUP BY address_count
"""


# --- bridge_repeated_links ---------------------------------------------------------

def repeated_links(bridge: DataFrame) -> DataFrame:
    """Pairs on two or more rows, with how many distinct whole rows they hold.

    Grouping by every column first treats nulls as equal and compares strings
    exactly; the second grouping then counts rows and distinct rows per pair.
    """
    whole = bridge.groupBy(*bridge.columns).agg(F.count(F.lit(1)).alias("_n"))
    per = whole.groupBy(C, A).agg(
        F.sum("_n").cast("bigint").alias("row_count"),
        F.count(F.lit(1)).alias("distinct_row_count"),
    )
    return per.where(F.col("row_count") >= 2)


def bridge_repeated_links(spark: SparkSession, source_dir: str) -> DataFrame:
    """Constituent-address pairs recorded on more than one bridge row."""
    return repeated_links(T.read(spark, source_dir, T.BRIDGE))


BRIDGE_REPEATED_LINKS_SQL = """
WITH whole AS (
    SELECT ConstituentSK, AddressSK, ConstituentAddressPreferredIndicator, LinkStatus, ETLModifiedDate,
           count(*) AS n
    FROM fact_constituent_address GROUP BY ALL
)
SELECT ConstituentSK, AddressSK, sum(n)::BIGINT AS row_count, count(*) AS distinct_row_count
FROM whole GROUP BY ConstituentSK, AddressSK
HAVING sum(n) >= 2
"""


# --- constituents_without_address --------------------------------------------------

def without_address(constituents: DataFrame, bridge: DataFrame, addresses: DataFrame) -> DataFrame:
    """Constituents with no bridge link to an existing address."""
    linked = bridge.where(F.col(A).isNotNull()).select(C, A).join(addresses.select(A), A, "left_semi")
    # One row per linked constituent, so a placeholder holding many links is no hot key.
    return constituents.select(C, "C360ConstituentNK").join(linked.select(C).distinct(), C, "left_anti")


def constituents_without_address(spark: SparkSession, source_dir: str) -> DataFrame:
    """Constituents with no link to an existing address."""
    return without_address(
        T.read(spark, source_dir, T.CONSTITUENTS),
        T.read(spark, source_dir, T.BRIDGE),
        T.read(spark, source_dir, T.ADDRESSES),
    )


CONSTITUENTS_WITHOUT_ADDRESS_SQL = """
SELECT c.ConstituentSK, c.C360ConstituentNK
FROM dim_constituent c
WHERE NOT EXISTS (
    SELECT 1 FROM fact_constituent_address f JOIN dim_address a ON a.AddressSK = f.AddressSK
    WHERE f.ConstituentSK = c.ConstituentSK
)
"""


# --- busiest_constituents ----------------------------------------------------------

def busiest(bridge: DataFrame, constituents: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` constituents with the most bridge rows, their share of all rows and their name."""
    total = bridge.agg(F.count(F.lit(1))).scalar()
    per = bridge.groupBy(C).agg(F.count(F.lit(1)).alias("row_count"))
    order = [F.col("row_count").desc(), F.col(C).asc()]
    top = per.orderBy(*order).limit(k).withColumn("row_rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    # Only the k constituents are looked up; the rest of the dimension is never shuffled.
    names = constituents.select(C, "FullName").join(F.broadcast(top.select(C)), C, "left_semi").dropDuplicates([C])
    return top.join(names, C, "left").select(
        "row_rank", C, "FullName", "row_count", (F.col("row_count") / total).cast("double").alias("share")
    )


def busiest_constituents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top 10 constituents by bridge rows."""
    return busiest(T.read(spark, source_dir, T.BRIDGE), T.read(spark, source_dir, T.CONSTITUENTS))


BUSIEST_CONSTITUENTS_SQL = """
WITH per AS (
    SELECT ConstituentSK, count(*) AS row_count FROM fact_constituent_address GROUP BY ConstituentSK
), top AS (
    SELECT CAST(row_number() OVER (ORDER BY row_count DESC, ConstituentSK ASC) AS INTEGER) AS row_rank,
           ConstituentSK, row_count
    FROM per ORDER BY row_count DESC, ConstituentSK ASC LIMIT 10
)
SELECT t.row_rank, t.ConstituentSK, c.FullName, t.row_count,
       t.row_count / (SELECT count(*) FROM fact_constituent_address)::DOUBLE AS share
FROM top t LEFT JOIN dim_constituent c ON c.ConstituentSK = t.ConstituentSK
"""


# --- link_status_profile -----------------------------------------------------------

def link_status_profile(bridge: DataFrame) -> DataFrame:
    """Bridge rows per normalised link status (trimmed, upper-cased, empty as null), with the
    number of distinct stored spellings behind each."""
    return bridge.groupBy(normalise_upper("LinkStatus").alias("status")).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("LinkStatus").alias("spellings"),
    )


def bridge_link_status_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """How the bridge's link status is spelled, to normalise it before status-based filters."""
    return link_status_profile(T.read(spark, source_dir, T.BRIDGE))


BRIDGE_LINK_STATUS_PROFILE_SQL = """
SELECT nullif(upper(trim(LinkStatus)), '') AS status, count(*) AS row_count, count(DISTINCT LinkStatus) AS spellings
FROM fact_constituent_address GROUP BY 1
"""
