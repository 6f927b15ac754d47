"""Queries over the purchased prospect tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.functions.text import normalise_upper
from lakeload.plans import tables as T

P = "ProspectSK"


def demographic_repeats(prospect_demographics: DataFrame) -> DataFrame:
    """Prospects with two or more demographic rows, and how many distinct ages and genders they carry."""
    groups = prospect_demographics.groupBy(P).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("IndividualAge").alias("age_values"),
        F.count_distinct("IndividualGender").alias("gender_values"),
    )
    return groups.where(F.col("row_count") >= 2)


def prospect_demographic_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Prospects that have more than one demographic row."""
    return demographic_repeats(T.read(spark, source_dir, T.PROSPECT_DEMOGRAPHICS))


PROSPECT_DEMOGRAPHIC_REPEATS_SQL = """
SELECT ProspectSK, count(*) AS row_count, count(DISTINCT IndividualAge) AS age_values,
       count(DISTINCT IndividualGender) AS gender_values
FROM dim_prospect_demographic GROUP BY ProspectSK HAVING count(*) >= 2
"""


def email_links(prospects: DataFrame, emails: DataFrame) -> DataFrame:
    """Email rows per prospect, plus one row (null key, known false) for links to unknown prospects."""
    per = (
        emails.where(F.col("ProspectID").isNotNull())
        .groupBy(F.col("ProspectID").alias(P))
        .agg(F.count(F.lit(1)).alias("email_count"))
    )
    keys = prospects.select(P)
    known = keys.join(per, P, "left").select(
        P, F.lit(True).alias("known"), F.coalesce("email_count", F.lit(0)).cast("bigint").alias("email_count")
    )
    unknown = per.join(keys, P, "left_anti").agg(F.sum("email_count").alias("n")).select(
        F.lit(None).cast("bigint").alias(P),
        F.lit(False).alias("known"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("email_count"),
    )
    return known.unionAll(unknown)


def prospect_email_links(spark: SparkSession, source_dir: str) -> DataFrame:
    """Email records per prospect, and those pointing to unknown prospects."""
    return email_links(T.read(spark, source_dir, T.PROSPECTS), T.read(spark, source_dir, T.EMAILS))


PROSPECT_EMAIL_LINKS_SQL = """
WITH per AS (
    SELECT ProspectID, count(*) AS n FROM dim_email_address WHERE ProspectID IS NOT NULL GROUP BY ProspectID
)
SELECT p.ProspectSK, true AS known, coalesce(per.n, 0) AS email_count
FROM dim_prospect p LEFT JOIN per ON per.ProspectID = p.ProspectSK
UNION ALL
SELECT NULL, false, coalesce(sum(n), 0)::BIGINT
FROM per WHERE ProspectID NOT IN (SELECT ProspectSK FROM dim_prospect)
"""


def duplicate_names(prospects: DataFrame) -> DataFrame:
    """Normalised (first, last) name pairs held by two or more prospects; empty stays empty."""
    return (
        prospects.groupBy(
            normalise_upper("IndividualFirstName", empty_as_null=False).alias("first_name"),
            normalise_upper("IndividualLastName", empty_as_null=False).alias("last_name"),
        )
        .agg(F.count(F.lit(1)).alias("prospect_count"))
        .where(F.col("prospect_count") >= 2)
    )


def prospect_duplicate_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Prospect name pairs shared by several prospects."""
    return duplicate_names(T.read(spark, source_dir, T.PROSPECTS))


PROSPECT_DUPLICATE_NAMES_SQL = """
SELECT upper(trim(IndividualFirstName)) AS first_name, upper(trim(IndividualLastName)) AS last_name,
       count(*) AS prospect_count
FROM dim_prospect GROUP BY 1, 2 HAVING count(*) >= 2
"""


def gender_age_profile(prospect_demographics: DataFrame) -> DataFrame:
    """Rows and age statistics per stored gender code."""
    age = F.col("IndividualAge")
    return prospect_demographics.groupBy("IndividualGender").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count(age).alias("age_count"),
        F.min(age).cast("int").alias("min_age"),
        F.max(age).cast("int").alias("max_age"),
        F.avg(age).cast("double").alias("avg_age"),
    )


def prospect_gender_age_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """The prospect demographic feed by gender code as stored."""
    return gender_age_profile(T.read(spark, source_dir, T.PROSPECT_DEMOGRAPHICS))


PROSPECT_GENDER_AGE_PROFILE_SQL = """
SELECT IndividualGender, count(*) AS row_count, count(IndividualAge) AS age_count,
       min(IndividualAge)::INTEGER AS min_age, max(IndividualAge)::INTEGER AS max_age,
       avg(IndividualAge)::DOUBLE AS avg_age
FROM dim_prospect_demographic GROUP BY IndividualGender
"""
