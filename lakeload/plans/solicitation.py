"""The mailing list for purchased prospects: one piece per home, and none for people who may be constituents already."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.plans import tables as T
from lakeload.plans.matching import P, home_key, prospect_constituent_match


def mailing_per_home(strangers: DataFrame, contacts: DataFrame) -> DataFrame:
    """One row per home of ``strangers`` (column ``ProspectSK``), addressed to the one with the smallest key.

    A home is a street and postal code without regard to case and surrounding blanks. A prospect with several homes counts
    at each. Name, city and country are copied from one contact line of the addressee there.
    """
    lines = contacts.join(strangers.select(P), P, "left_semi").select(home_key().alias("home"), P, F.struct(P, "MailingName", "CityName", "CountryCode").alias("line"))
    homes = lines.where(F.col("home").isNotNull()).groupBy("home").agg(F.count_distinct(P).alias("prospect_count"), F.min("line").alias("line"))
    return homes.select("home.street", "home.postal_code", f"line.{P}", "prospect_count", "line.MailingName", "line.CityName", "line.CountryCode")


def prospect_solicitation_list(spark: SparkSession, source_dir: str) -> DataFrame:
    """One mailing per home of prospects without any evidence that they are constituents."""
    strangers = prospect_constituent_match(spark, source_dir).where("match_level = 'none'")
    return mailing_per_home(strangers, T.read(spark, source_dir, T.PROSPECT_CONTACTS))
