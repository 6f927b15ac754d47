"""Queries over the constituent dimension and the tables that hang off it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.functions.text import normalise_lower
from lakeload.plans import tables as T
from lakeload.plans.bridge import A, C, distinct_pairs

NK = "C360ConstituentNK"


def natural_key_check(constituents: DataFrame) -> DataFrame:
    """Natural keys held by two or more rows, plus the null key when any row lacks one."""
    groups = constituents.groupBy(NK).agg(
        F.count(F.lit(1)).alias("sk_count"), F.min(C).alias("min_sk"), F.max(C).alias("max_sk")
    )
    return groups.where((F.col("sk_count") >= 2) | F.col(NK).isNull())


def constituent_natural_key_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Null natural keys and natural keys carried by several surrogate keys."""
    return natural_key_check(T.read(spark, source_dir, T.CONSTITUENTS))


CONSTITUENT_NATURAL_KEY_CHECK_SQL = """
SELECT C360ConstituentNK, count(*) AS sk_count, min(ConstituentSK) AS min_sk, max(ConstituentSK) AS max_sk
FROM dim_constituent GROUP BY C360ConstituentNK
HAVING count(*) >= 2 OR C360ConstituentNK IS NULL
"""


def coverage(constituents: DataFrame, demographics: DataFrame) -> DataFrame:
    """Constituents with and without demographics, and demographic rows of unknown constituents."""
    keys_c = constituents.select(C)
    keys_d = demographics.select(C)
    parts = [
        ("matched", keys_c.join(keys_d, C, "left_semi")),
        ("no_demographics", keys_c.join(keys_d, C, "left_anti")),
        ("orphan_demographics", keys_d.join(keys_c, C, "left_anti")),
    ]
    counted = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("category"), "row_count") for name, df in parts]
    return reduce(DataFrame.unionAll, counted)


def demographic_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconcile the constituent dimension with its demographic table."""
    return coverage(T.read(spark, source_dir, T.CONSTITUENTS), T.read(spark, source_dir, T.DEMOGRAPHICS))


DEMOGRAPHIC_COVERAGE_SQL = """
SELECT 'matched' AS category, count(*) AS row_count FROM dim_constituent c
WHERE c.ConstituentSK IN (SELECT ConstituentSK FROM dim_constituent_demographic)
UNION ALL
SELECT 'no_demographics', count(*) FROM dim_constituent c
WHERE c.ConstituentSK NOT IN (SELECT ConstituentSK FROM dim_constituent_demographic)
UNION ALL
SELECT 'orphan_demographics', count(*) FROM dim_constituent_demographic d
WHERE d.ConstituentSK NOT IN (SELECT ConstituentSK FROM dim_constituent)
"""


def per_source_system(sources: DataFrame, constituents: DataFrame, emails: DataFrame) -> DataFrame:
    """Constituent and email rows per source system, with one extra row (null key) for the rest.

    Counts are taken per SourceSK first (map-side combined), so only one row per
    source key meets the small source dimension.
    """
    sk = "SourceSK"
    known = sources.select(sk).where(F.col(sk).isNotNull()).dropDuplicates([sk]).withColumn("_known", F.lit(True))

    def counted(df: DataFrame, name: str) -> DataFrame:
        per = df.groupBy(sk).agg(F.count(F.lit(1)).alias(name))
        resolved = per.join(known, sk, "left").select(
            F.when(F.col("_known"), F.col(sk)).alias(sk), F.col(name)
        )
        return resolved.groupBy(sk).agg(F.sum(name).cast("bigint").alias(name))

    # The catch-all row exists even when no record needs it.
    catch_all = sources.sparkSession.range(1).select(
        F.lit(None).cast("bigint").alias(sk), F.lit(None).cast("string").alias("SourceName")
    )
    rows = sources.select(sk, "SourceName").unionAll(catch_all)
    cc = counted(constituents, "constituent_count").alias("cc")
    ec = counted(emails, "email_count").alias("ec")
    r = rows.alias("r")
    out = r.join(cc, F.col("r.SourceSK").eqNullSafe(F.col("cc.SourceSK")), "left").join(
        ec, F.col("r.SourceSK").eqNullSafe(F.col("ec.SourceSK")), "left"
    )
    return out.select(
        F.col("r.SourceSK").alias(sk),
        F.col("r.SourceName").alias("SourceName"),
        F.coalesce(F.col("cc.constituent_count"), F.lit(0)).cast("bigint").alias("constituent_count"),
        F.coalesce(F.col("ec.email_count"), F.lit(0)).cast("bigint").alias("email_count"),
    )


def records_per_source_system(spark: SparkSession, source_dir: str) -> DataFrame:
    """Constituents and email records contributed by each source system."""
    return per_source_system(
        T.read(spark, source_dir, T.SOURCE_SYSTEMS),
        T.read(spark, source_dir, T.CONSTITUENTS),
        T.read(spark, source_dir, T.EMAILS),
    )


RECORDS_PER_SOURCE_SYSTEM_SQL = """
WITH resolved_c AS (
    SELECT CASE WHEN SourceSK IN (SELECT SourceSK FROM dim_source) THEN SourceSK END AS SourceSK, count(*) AS n
    FROM dim_constituent GROUP BY 1
), resolved_e AS (
    SELECT CASE WHEN SourceSK IN (SELECT SourceSK FROM dim_source) THEN SourceSK END AS SourceSK, count(*) AS n
    FROM dim_email_address GROUP BY 1
), keys AS (
    SELECT SourceSK, SourceName FROM dim_source
    UNION ALL SELECT NULL, NULL
)
SELECT k.SourceSK, k.SourceName,
       coalesce(c.n, 0) AS constituent_count, coalesce(e.n, 0) AS email_count
FROM keys k
LEFT JOIN resolved_c c ON c.SourceSK IS NOT DISTINCT FROM k.SourceSK
LEFT JOIN resolved_e e ON e.SourceSK IS NOT DISTINCT FROM k.SourceSK
"""


def summary_360(
    constituents: DataFrame,
    bridge: DataFrame,
    addresses: DataFrame,
    emails: DataFrame,
    demographics: DataFrame,
) -> DataFrame:
    """One wide row per constituent: address links, preferred address, emails and demographics.

    Each side is aggregated to one row per constituent before the joins, and all
    three aggregates share the constituent key's partitioning, so the joins add
    no further shuffle of those sides.
    """
    links = distinct_pairs(bridge).join(addresses.select(A), A, "left_semi").groupBy(C).agg(
        F.count(F.lit(1)).alias("address_count"),
        F.min(F.when(F.col("preferred"), F.col(A))).alias("preferred_address"),
    )
    mail = (
        emails.where(F.col(C).isNotNull())
        .select(C, normalise_lower("EmailAddressNK").alias("addr"))
        .where(F.col("addr").isNotNull())
        .groupBy(C)
        .agg(F.count_distinct("addr").alias("email_count"))
    )
    demo = demographics.groupBy(C).agg(F.min("Age").alias("Age"), F.lit(True).alias("has_demographics"))
    out = constituents.select(C, "C360ConstituentNK").join(links, C, "left").join(mail, C, "left").join(demo, C, "left")
    return out.select(
        C,
        "C360ConstituentNK",
        F.coalesce("address_count", F.lit(0)).cast("bigint").alias("address_count"),
        "preferred_address",
        F.coalesce("email_count", F.lit(0)).cast("bigint").alias("email_count"),
        F.coalesce("has_demographics", F.lit(False)).alias("has_demographics"),
        F.col("Age").cast("int").alias("Age"),
    )


def constituent_360_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """The lake's single view of a constituent."""
    return summary_360(
        T.read(spark, source_dir, T.CONSTITUENTS),
        T.read(spark, source_dir, T.BRIDGE),
        T.read(spark, source_dir, T.ADDRESSES),
        T.read(spark, source_dir, T.EMAILS),
        T.read(spark, source_dir, T.DEMOGRAPHICS),
    )


CONSTITUENT_360_SUMMARY_SQL = """
WITH links AS (
    SELECT f.ConstituentSK, f.AddressSK,
           bool_or(coalesce(f.ConstituentAddressPreferredIndicator, false)) AS preferred
    FROM fact_constituent_address f
    WHERE f.AddressSK IN (SELECT AddressSK FROM dim_address)
    GROUP BY f.ConstituentSK, f.AddressSK
), la AS (
    SELECT ConstituentSK, count(*) AS address_count,
           min(AddressSK) FILTER (WHERE preferred) AS preferred_address
    FROM links GROUP BY ConstituentSK
), mail AS (
    SELECT ConstituentSK, count(DISTINCT nullif(lower(trim(EmailAddressNK)), '')) AS email_count
    FROM dim_email_address WHERE ConstituentSK IS NOT NULL GROUP BY ConstituentSK
), demo AS (
    SELECT ConstituentSK, min(Age) AS Age FROM dim_constituent_demographic GROUP BY ConstituentSK
)
SELECT c.ConstituentSK, c.C360ConstituentNK,
       coalesce(la.address_count, 0) AS address_count, la.preferred_address,
       coalesce(mail.email_count, 0) AS email_count,
       demo.ConstituentSK IS NOT NULL AS has_demographics, demo.Age
FROM dim_constituent c
LEFT JOIN la ON la.ConstituentSK = c.ConstituentSK
LEFT JOIN mail ON mail.ConstituentSK = c.ConstituentSK
LEFT JOIN demo ON demo.ConstituentSK = c.ConstituentSK
"""
