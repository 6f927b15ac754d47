"""Grouping constituents into connected clusters.

Households join constituents that share a postal address; identity clusters join
constituents that share an email address. Both are connected components of a
graph whose edges come from shared keys. A shared key links its members by a
star to the key's smallest member rather than by all pairs, so a placeholder
address held by thousands of constituents adds as many edges as members.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.functions.text import normalise_lower
from lakeload.operators.components import connected_components, group_star_edges
from lakeload.plans import tables as T
from lakeload.plans.bridge import CONSTITUENT_PREFERRED_ADDRESS_SQL, preferred_address
from lakeload.plans.loads import shared_folder

C = "ConstituentSK"


def _components(members: DataFrame, group: str) -> DataFrame:
    nodes = members.select(F.col(C).alias("node")).where(F.col("node").isNotNull())
    labelled = connected_components(group_star_edges(members, C, group), nodes)
    return labelled.select(
        F.col("node").alias(C), F.col("component").alias("component_id"), "component_size"
    )


def address_households(bridge: DataFrame) -> DataFrame:
    """Constituents of bridge rows with an address, grouped through shared AddressSK values."""
    members = bridge.where(F.col("AddressSK").isNotNull()).select(C, "AddressSK")
    return _components(members, "AddressSK")


def shared_address_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Households: connected groups of constituents linked through shared addresses."""
    shared_folder(spark)
    return address_households(T.read(spark, source_dir, T.BRIDGE))


def email_identities(emails: DataFrame) -> DataFrame:
    """Constituents grouped through shared normalised email addresses."""
    members = (
        emails.select(C, normalise_lower("EmailAddressNK").alias("email_address"))
        .where(F.col(C).isNotNull() & F.col("email_address").isNotNull())
    )
    return _components(members, "email_address")


def email_identity_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Connected identity clusters of constituents that share any email address."""
    shared_folder(spark)
    return email_identities(T.read(spark, source_dir, T.EMAILS))


# Expected results by brute force: every pair within a shared key is an edge and the
# reachable set of each node is expanded until it stops growing. Quadratic per
# component, so only for checking small tables.
_REACH_SQL = """
WITH RECURSIVE members AS (
    {members}
), edges AS (
    SELECT DISTINCT a.c AS src, b.c AS dst FROM members a JOIN members b ON a.g = b.g
), reach(node, other) AS (
    SELECT src, dst FROM edges
    UNION
    SELECT r.node, e.dst FROM reach r JOIN edges e ON e.src = r.other
)
SELECT node AS ConstituentSK, min(other) AS component_id, count(DISTINCT other) AS component_size
FROM reach GROUP BY node
"""

SHARED_ADDRESS_COMPONENTS_SQL = _REACH_SQL.format(
    members="SELECT DISTINCT ConstituentSK AS c, AddressSK AS g FROM fact_constituent_address WHERE AddressSK IS NOT NULL"
)

EMAIL_IDENTITY_COMPONENTS_SQL = _REACH_SQL.format(
    members="SELECT DISTINCT ConstituentSK AS c, nullif(lower(trim(EmailAddressNK)), '') AS g "
    "FROM dim_email_address "
    "WHERE ConstituentSK IS NOT NULL AND nullif(lower(trim(EmailAddressNK)), '') IS NOT NULL"
)


def mailing_list(
    constituents: DataFrame, bridge: DataFrame, addresses: DataFrame, homes: DataFrame | None = None
) -> DataFrame:
    """One mailing per home: each distinct preferred address, to its smallest constituent.

    Members of one household can live at several addresses, and each of those homes gets its
    mailing. ``component_id`` names the household (the shared-address component), so a
    campaign can still be counted by household; pass ``homes`` (``ConstituentSK, component_id,
    component_size``, as written by the household query) to reuse a stored run. Each
    constituent's preferred address is resolved as in the preferred-address query, and the choice per
    address is a map-side combined minimum.
    """
    homes = address_households(bridge) if homes is None else homes
    preferred = preferred_address(constituents, bridge, addresses).where(F.col("AddressSK").isNotNull())
    chosen = homes.join(preferred, C).groupBy("component_id", "component_size", "AddressSK").agg(
        F.min(F.struct(C, "AddressSK", "CityName", "PostalCode", "CountryCode")).alias("m")
    )
    return chosen.select(
        "component_id",
        F.col("component_size").alias("member_count"),
        F.col("m.ConstituentSK").alias("ConstituentSK"),
        F.col("m.AddressSK").alias("AddressSK"),
        F.col("m.CityName").alias("CityName"),
        F.col("m.PostalCode").alias("PostalCode"),
        F.col("m.CountryCode").alias("CountryCode"),
    )


def household_mailing_list(spark: SparkSession, source_dir: str) -> DataFrame:
    """One mailing per preferred address, to avoid sending several pieces to one home and none to another."""
    shared_folder(spark)
    return mailing_list(
        T.read(spark, source_dir, T.CONSTITUENTS), T.read(spark, source_dir, T.BRIDGE), T.read(spark, source_dir, T.ADDRESSES)
    )


HOUSEHOLD_MAILING_LIST_SQL = """
WITH homes AS (
""" + SHARED_ADDRESS_COMPONENTS_SQL.replace("WITH RECURSIVE", "    WITH RECURSIVE") + """
), preferred AS (
""" + "    SELECT * FROM (" + CONSTITUENT_PREFERRED_ADDRESS_SQL + ") WHERE AddressSK IS NOT NULL" + """
), joined AS (
    SELECT h.component_id, h.component_size, p.ConstituentSK, p.AddressSK, p.CityName, p.PostalCode, p.CountryCode
    FROM homes h JOIN preferred p ON p.ConstituentSK = h.ConstituentSK
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY AddressSK ORDER BY ConstituentSK) AS rn FROM joined
)
SELECT component_id, component_size AS member_count, ConstituentSK, AddressSK, CityName, PostalCode, CountryCode
FROM ranked WHERE rn = 1
"""
