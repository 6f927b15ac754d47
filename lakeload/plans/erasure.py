"""Reloading the lake without people who asked to be forgotten.

A request names constituents. Everyone under the same natural key goes with them, and so does what the sources hold
about them: their links, emails and demographics, the prospects that their emails name, and addresses that nobody else uses.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.operators.audit import RunTimestamp, run_timestamp
from lakeload.plans import specs as S
from lakeload.plans import tables as T
from lakeload.plans.bridge import A, C
from lakeload.plans.loads import lake_root, run_job
from lakeload.plans.matching import PLACEHOLDER_CONSTITUENT, P
from lakeload.sources.frames import FrameSource

NATURAL_KEY = "C360ConstituentNK"


def erased_constituents(requests: DataFrame, constituents: DataFrame) -> DataFrame:
    """Distinct keys of the requested constituents and of all that share a natural key with one, the placeholder aside."""
    asked = requests.select(C).where(F.col(C) != PLACEHOLDER_CONSTITUENT).distinct()
    named = constituents.where((F.col(NATURAL_KEY) != "") & (F.col(C) != PLACEHOLDER_CONSTITUENT)).select(C, NATURAL_KEY)
    shared = named.join(asked, C, "left_semi").select(NATURAL_KEY)
    return asked.unionByName(named.join(shared, NATURAL_KEY, "left_semi").select(C)).distinct()


def without_people(tables: Mapping[str, DataFrame], erased: DataFrame) -> dict[str, DataFrame]:
    """The source tables without the rows about ``erased`` constituents."""
    rest = dict(tables)
    for name in (T.CONSTITUENTS, T.DEMOGRAPHICS, T.BRIDGE, T.EMAILS):
        rest[name] = tables[name].join(erased, C, "left_anti").select(tables[name].columns)
    prospects = tables[T.EMAILS].join(erased, C, "left_semi").select(F.col("ProspectID").alias(P)).distinct()
    for name in (T.PROSPECTS, T.PROSPECT_DEMOGRAPHICS):
        rest[name] = tables[name].join(prospects, P, "left_anti").select(tables[name].columns)
    theirs = tables[T.BRIDGE].join(erased, C, "left_semi").select(A).distinct()
    unused = theirs.join(rest[T.BRIDGE].select(A), A, "left_anti")
    rest[T.ADDRESSES] = tables[T.ADDRESSES].join(unused, A, "left_anti").select(tables[T.ADDRESSES].columns)
    return rest


def reload_without(
    spark: SparkSession, source_dir: str, requests: DataFrame, root: str | None = None, mask: object = "false", run_ts: RunTimestamp = None
) -> DataFrame:
    """Run both nightly jobs without the people in ``requests`` (column ``ConstituentSK``).

    Returns one row per lake table: ``TableName``, ``source_rows``, ``erased_rows`` and ``kept_rows``, the last counted
    in the written snapshot. All eight snapshots are replaced, so none keeps a copy of the erased rows.
    """
    root, ts = lake_root(spark, root), run_timestamp(run_ts)
    tables = {name: T.read(spark, source_dir, name) for name in T.SOURCE_TABLES}
    # Every filter needs the list, and the loads run one after another.
    erased = erased_constituents(requests, tables[T.CONSTITUENTS]).checkpoint()
    source = FrameSource(without_people(tables, erased))
    written = run_job(spark, source, S.WAREHOUSE, root, mask, ts).unionByName(run_job(spark, source, S.PROSPECTS, root, mask, ts))
    whole = None
    for spec in S.ALL_TABLES:
        rows = tables[spec.source.extract].agg(F.count(F.lit(1)).alias("source_rows")).select(F.lit(spec.table_name).alias("TableName"), "source_rows")
        whole = rows if whole is None else whole.unionByName(rows)
    return whole.join(written, "TableName").select(
        "TableName", "source_rows", (F.col("source_rows") - F.col("row_count")).alias("erased_rows"), F.col("row_count").alias("kept_rows")
    )
