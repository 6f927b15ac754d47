"""Constituents that may be one person, by shared natural key, shared email, or the same name at one address.

A group lists all of its members, however many share a value: sizes are counted by a map-side combined aggregate and
looked up by key, so no task holds a group and no members are paired.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.functions.text import normalise_lower, normalise_upper
from lakeload.operators.skew import lookup_join
from lakeload.plans import tables as T
from lakeload.plans.bridge import A, C
from lakeload.plans.matching import PLACEHOLDER_CONSTITUENT


def duplicate_candidates(constituents: DataFrame, former_names: DataFrame, emails: DataFrame, bridge: DataFrame) -> DataFrame:
    """One row per group and member: ``evidence``, ``shared_value``, ``AddressSK``, ``ConstituentSK`` and ``group_size``."""
    people = constituents.where(F.col(C) != PLACEHOLDER_CONSTITUENT)
    nowhere = F.lit(None).cast("bigint")
    natural = people.select(C, F.lit("natural_key").alias("evidence"), F.col("C360ConstituentNK").alias("shared_value"), nowhere.alias(A))
    by_email = emails.select(C, F.lit("email").alias("evidence"), normalise_lower("EmailAddressNK").alias("shared_value"), nowhere.alias(A))
    names = people.select(C, F.col("FullName").alias("name")).unionAll(former_names.select(C, "FormerName"))
    names = names.select(C, normalise_upper("name").alias("shared_value")).where("shared_value IS NOT NULL").distinct()
    homes = bridge.select(C, A).where((F.col(C) != PLACEHOLDER_CONSTITUENT) & F.col(A).isNotNull()).distinct()
    at_home = names.join(homes, C).select(C, F.lit("household_name").alias("evidence"), "shared_value", A)

    members = natural.unionByName(by_email.join(people.select(C), C, "left_semi")).unionByName(at_home.join(people.select(C), C, "left_semi"))
    members = members.where("shared_value != ''").distinct()
    members = members.select(C, F.struct("evidence", "shared_value", A).alias("shared"))
    sizes = members.groupBy("shared").agg(F.count(F.lit(1)).alias("group_size")).where("group_size > 1")
    return lookup_join(members, sizes, "shared").select("shared.evidence", "shared.shared_value", f"shared.{A}", C, "group_size")


def constituent_duplicate_candidates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Constituents to review before merging records."""
    return duplicate_candidates(*(T.read(spark, source_dir, name) for name in (T.CONSTITUENTS, T.FORMER_NAMES, T.EMAILS, T.BRIDGE)))


CONSTITUENT_DUPLICATE_CANDIDATES_SQL = """
WITH people AS (SELECT * FROM dim_constituent WHERE ConstituentSK <> 1),
names AS (
  SELECT ConstituentSK, upper(trim(FullName)) AS v FROM people
  UNION SELECT ConstituentSK, upper(trim(FormerName)) FROM constituent_former_name),
members AS (
  SELECT 'natural_key' AS evidence, C360ConstituentNK AS shared_value, NULL::BIGINT AS AddressSK, ConstituentSK FROM people
  UNION SELECT 'email', lower(trim(EmailAddressNK)), NULL, ConstituentSK FROM dim_email_address
  UNION SELECT 'household_name', v, AddressSK, ConstituentSK FROM names JOIN fact_constituent_address USING (ConstituentSK) WHERE AddressSK IS NOT NULL),
known AS (SELECT * FROM members WHERE shared_value <> '' AND ConstituentSK IN (SELECT ConstituentSK FROM people))
SELECT * FROM (SELECT *, count(*) OVER (PARTITION BY evidence, shared_value, AddressSK) AS group_size FROM known) WHERE group_size > 1
"""
