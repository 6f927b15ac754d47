"""A masked lake whose tables still join, for development and tests.

The masked loads blank or leave out the keys that link people, so their tables can't be joined. Here every such key is
replaced by a pseudonym instead (see :mod:`lakeload.operators.pseudonyms`). All other sensitive columns are masked as ever.
"""

from __future__ import annotations

import secrets
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.operators.audit import RunTimestamp
from lakeload.operators.pseudonyms import pseudonymise
from lakeload.plans import specs as S
from lakeload.plans.bridge import A, C
from lakeload.plans.loads import lake_root, read_table_snapshot, run_job
from lakeload.plans.matching import P
from lakeload.sources.base import TableSource
from lakeload.sources.extracts import ParquetExtracts
from lakeload.sources.frames import FrameSource

# The key columns of each source table and what their values name. A ProspectID is a ProspectSK.
KEY_KINDS = {
    S.EMAIL.source.extract: {C: "constituent", "ProspectID": "prospect"},
    S.DEMOGRAPHIC.source.extract: {C: "constituent"},
    S.ADDRESS.source.extract: {A: "address"},
    S.CONSTITUENT_ADDRESS.source.extract: {C: "constituent", A: "address"},
    S.CONSTITUENT.source.extract: {C: "constituent", "C360ConstituentNK": "natural key"},
    S.PROSPECT.source.extract: {P: "prospect"},
    S.PROSPECT_DEMOGRAPHIC.source.extract: {P: "prospect"},
}

# Which column refers to which table's key.
REFERENCES = (
    (S.DEMOGRAPHIC, C, S.CONSTITUENT, C),
    (S.CONSTITUENT_ADDRESS, C, S.CONSTITUENT, C),
    (S.EMAIL, C, S.CONSTITUENT, C),
    (S.CONSTITUENT_ADDRESS, A, S.ADDRESS, A),
    (S.EMAIL, "ProspectID", S.PROSPECT, P),
    (S.PROSPECT_DEMOGRAPHIC, P, S.PROSPECT, P),
)


def with_keys(spec: S.TableSpec) -> S.TableSpec:
    """The spec of a masked load that also keeps the table's keys and doesn't blank them."""
    keys = KEY_KINDS.get(spec.source.extract, {})
    keep = spec.keep and (*[k for k in keys if k not in spec.keep], *spec.keep)
    return replace(spec, keep=keep, mask={c: token for c, token in spec.mask.items() if c not in keys})


JOINABLE = S.JobSpec("joinable", tuple(with_keys(spec) for spec in S.ALL_TABLES))


def reference_matches(spark: SparkSession, root: str) -> DataFrame:
    """How the written snapshots join: one row per reference, empty tables included.

    ``distinct_keys`` counts the pseudonyms in the referring column, ``matched_rows`` its rows whose pseudonym the other
    table has. Rows are counted by key before the join, so a frequent key is one row there.
    """
    parts = []
    for table, column, other, key in REFERENCES:
        used = read_table_snapshot(spark, root, table).select(F.col(column).alias("key")).where("key IS NOT NULL")
        known = read_table_snapshot(spark, root, other).select(F.col(key).alias("key"), F.lit(True).alias("known")).distinct()
        matches = used.groupBy("key").agg(F.count(F.lit(1)).alias("n")).join(known, "key", "left")
        totals = matches.agg(F.count("key").alias("distinct_keys"), F.coalesce(F.sum(F.when(F.col("known"), F.col("n"))), F.lit(0)).alias("matched_rows"))
        parts.append(totals.select(F.lit(table.source.extract).alias("table_name"), F.lit(column).alias("column_name"), "distinct_keys", "matched_rows"))
    return reduce(DataFrame.unionAll, parts)


def publish_joinable(spark: SparkSession, source: TableSource, root: str, secret: str | bytes, run_ts: RunTimestamp = None) -> DataFrame:
    """Write all eight tables, masked and with pseudonymous keys, and return :func:`reference_matches`.

    The same secret gives the same pseudonyms in every run. Keep it away from those who use the lake. Use a root of its
    own: snapshots of the nightly loads have other columns. Columns that the masked loads leave clear stay clear.
    """
    frames = {}
    for spec in JOINABLE.tables:
        name = spec.source.extract
        frames[name] = pseudonymise(source.read(spark, spec.source), KEY_KINDS.get(name, {}), secret, spec.table_name)
    run_job(spark, FrameSource(frames), JOINABLE, root, "true", run_ts)
    return reference_matches(spark, root)


def joinable_masked_load(
    spark: SparkSession, source_dir: str, root: str | None = None, run_ts: RunTimestamp = None, secret: str | bytes | None = None
) -> DataFrame:
    """:func:`publish_joinable` over a folder of extracts. Without a secret, a random one is used and forgotten."""
    return publish_joinable(spark, ParquetExtracts(source_dir), lake_root(spark, root), secret or secrets.token_bytes(32), run_ts)


# Pseudonyms must join just as the source keys do.
JOINABLE_MASKED_LOAD_SQL = """
WITH used AS (
  SELECT 'dim_constituent_demographic' AS table_name, 'ConstituentSK' AS column_name, ConstituentSK AS k,
         ConstituentSK IN (SELECT ConstituentSK FROM dim_constituent) AS known FROM dim_constituent_demographic
  UNION ALL SELECT 'fact_constituent_address', 'ConstituentSK', ConstituentSK, ConstituentSK IN (SELECT ConstituentSK FROM dim_constituent) FROM fact_constituent_address
  UNION ALL SELECT 'dim_email_address', 'ConstituentSK', ConstituentSK, ConstituentSK IN (SELECT ConstituentSK FROM dim_constituent) FROM dim_email_address
  UNION ALL SELECT 'fact_constituent_address', 'AddressSK', AddressSK, AddressSK IN (SELECT AddressSK FROM dim_address) FROM fact_constituent_address
  UNION ALL SELECT 'dim_email_address', 'ProspectID', ProspectID, ProspectID IN (SELECT ProspectSK FROM dim_prospect) FROM dim_email_address
  UNION ALL SELECT 'dim_prospect_demographic', 'ProspectSK', ProspectSK, ProspectSK IN (SELECT ProspectSK FROM dim_prospect) FROM dim_prospect_demographic)
SELECT table_name, column_name, count(DISTINCT k) AS distinct_keys, count(*) FILTER (known) AS matched_rows FROM used GROUP BY ALL
"""
