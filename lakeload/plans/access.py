"""Everything the sources hold about people who asked to see their data.

A request names a constituent. The records of all constituents with the same natural key belong to the same person, and
so do the prospects that their emails name and the addresses that their links name.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.plans import tables as T
from lakeload.plans.bridge import A, C
from lakeload.plans.erasure import NATURAL_KEY
from lakeload.plans.matching import PLACEHOLDER_CONSTITUENT, P

# Source tables with rows about a person, by the key that leads to them.
BY_CONSTITUENT = (T.CONSTITUENTS, T.DEMOGRAPHICS, T.FORMER_NAMES, T.BRIDGE, T.EMAILS)
BY_PROSPECT = (T.PROSPECTS, T.PROSPECT_DEMOGRAPHICS, T.PROSPECT_CONTACTS)
PERSONAL_TABLES = (*BY_CONSTITUENT, T.ADDRESSES, *BY_PROSPECT)


def person_keys(requests: DataFrame, constituents: DataFrame) -> DataFrame:
    """Distinct pairs (``requester``, ``ConstituentSK``): each requested constituent with all keys of the same person.

    The placeholder constituent is no person: it can't ask, and its rows belong to nobody.
    """
    asked = requests.select(C).where(F.col(C) != PLACEHOLDER_CONSTITUENT).distinct()
    named = constituents.where((F.col(NATURAL_KEY) != "") & (F.col(C) != PLACEHOLDER_CONSTITUENT)).select(C, NATURAL_KEY).distinct()
    theirs = named.join(asked, C, "left_semi").withColumnRenamed(C, "requester")
    same = theirs.join(named, NATURAL_KEY).select("requester", C)
    return asked.select(F.col(C).alias("requester"), C).unionByName(same).distinct()


def person_records(tables: Mapping[str, DataFrame], keys: DataFrame) -> DataFrame:
    """One row per requester and source row about them, for the pairs of :func:`person_keys`.

    Columns: ``ConstituentSK`` (the requester), ``table_name``, ``record_key`` (the source row's first column) and
    ``record``, the whole source row as JSON with nulls written out and binary values in base64. A row that is reached in
    several ways counts once per requester; rows that the source repeats stay repeated.
    """
    homes = tables[T.BRIDGE].select(C, A).join(keys, C).select("requester", A).distinct()
    prospects = tables[T.EMAILS].select(C, F.col("ProspectID").alias(P)).join(keys, C).select("requester", P).distinct()
    reached = [(name, C, keys) for name in BY_CONSTITUENT] + [(T.ADDRESSES, A, homes)] + [(name, P, prospects) for name in BY_PROSPECT]
    parts = []
    for name, key, owners in reached:
        table = tables[name]
        # Rows become text after the join: only those that leave the sources are converted.
        theirs = table.select(F.col(key).alias("_key"), F.struct("*").alias("row")).join(owners.withColumnRenamed(key, "_key"), "_key")
        parts.append(
            theirs.select(
                F.col("requester").alias(C),
                F.lit(name).alias("table_name"),
                F.col("row")[table.columns[0]].cast("bigint").alias("record_key"),
                F.to_json("row", {"ignoreNullFields": "false"}).alias("record"),
            )
        )
    return reduce(DataFrame.unionAll, parts)


def export_people(spark: SparkSession, source_dir: str, requests: DataFrame) -> DataFrame:
    """:func:`person_records` over a folder of extracts, for the people in ``requests`` (column ``ConstituentSK``)."""
    tables = {name: T.read(spark, source_dir, name) for name in PERSONAL_TABLES}
    # Seven joins start from these keys.
    return person_records(tables, person_keys(requests, tables[T.CONSTITUENTS]).checkpoint())
