"""Post-load reconciliation: does each lake snapshot hold exactly what its load should have written?

For every table, the expected rows are the load's own projection of the source
(kept columns, mask tokens), and the written rows are the snapshot read back
without its audit columns. Both sides are reduced to a row count and an
order-independent fingerprint, the sum of a 64-bit hash of every row taken as a
38-digit decimal so that it cannot overflow. One aggregation per side, no join
and no shuffle of rows: cheap enough to run after every nightly load.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.operators.audit import AUDIT_COLUMNS, RunTimestamp, run_timestamp
from lakeload.plans import specs as S
from lakeload.plans.loads import build_load, lake_root, read_table_snapshot, run_job
from lakeload.sources.base import TableSource
from lakeload.sources.extracts import ParquetExtracts


def fingerprint(df: DataFrame) -> list[Column]:
    """Row count and the sum of per-row hashes.

    The hash skips nulls, so each column is hashed with a flag that says whether it is null.
    """
    row_hash = F.xxhash64(*[x for c in df.columns for x in (df[c].isNull(), df[c])]).cast("decimal(38,0)")
    return [F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum(row_hash), F.lit(0)).cast("decimal(38,0)").alias("print")]


def reconcile(spark: SparkSession, source: TableSource, root: str, mask: object, specs, run_ts: RunTimestamp = None) -> DataFrame:
    """One row per table: expected and written row counts and fingerprints, and whether they agree.

    Every side is one aggregate row tagged with its table and side; a single
    grouping folds the tagged rows into one row per table, so the whole check is
    one Spark job.
    """
    ts = run_timestamp(run_ts)
    sides = []
    for spec in specs:
        expected = build_load(source.read(spark, spec.source), spec, mask, ts).drop(*AUDIT_COLUMNS)
        written = read_table_snapshot(spark, root, spec)
        written = written.select(*[written[c] for c in expected.columns])
        for side, df in (("source", expected), ("lake", written)):
            sides.append(df.agg(*fingerprint(df)).select(F.lit(spec.table_name).alias("TableName"), F.lit(side).alias("side"), "rows", "print"))
    tagged = reduce(DataFrame.unionAll, sides)

    def pick(side: str, col: str) -> Column:
        return F.max(F.when(F.col("side") == side, F.col(col)))

    folded = tagged.groupBy("TableName").agg(
        pick("source", "rows").alias("source_rows"),
        pick("lake", "rows").alias("lake_rows"),
        (pick("source", "print") == pick("lake", "print")).alias("fingerprint_match"),
    )
    order = F.create_map(*[x for i, spec in enumerate(specs) for x in (F.lit(spec.table_name), F.lit(i))])
    return (
        folded.withColumn("reconciled", (F.col("source_rows") == F.col("lake_rows")) & F.col("fingerprint_match"))
        .orderBy(order[F.col("TableName")])
    )


def load_reconciliation(spark: SparkSession, source_dir: str, root: str | None = None, run_ts: RunTimestamp = None) -> DataFrame:
    """Run both nightly jobs masked, then reconcile all eight snapshots against their sources."""
    root = lake_root(spark, root)
    source = ParquetExtracts(source_dir)
    ts = run_timestamp(run_ts)
    run_job(spark, source, S.WAREHOUSE, root, "true", ts)
    run_job(spark, source, S.PROSPECTS, root, "true", ts)
    return reconcile(spark, source, root, "true", S.ALL_TABLES, ts)


# Expected results: every snapshot holds exactly its source's rows.
LOAD_RECONCILIATION_SQL = f"""
SELECT TableName, n AS source_rows, n AS lake_rows, true AS fingerprint_match, true AS reconciled
FROM (
    SELECT 1 AS pos, '{S.SOURCE.table_name}' AS TableName, count(*) AS n FROM dim_source
    UNION ALL SELECT 2, 'Model.DimEmailAddress', count(*) FROM dim_email_address
    UNION ALL SELECT 3, 'Model.DimConstituentAggDemographic', count(*) FROM dim_constituent_demographic
    UNION ALL SELECT 4, 'Model.DimAddress', count(*) FROM dim_address
    UNION ALL SELECT 5, 'Model.FactConstituentAddress', count(*) FROM fact_constituent_address
    UNION ALL SELECT 6, 'Model.DimConstituent', count(*) FROM dim_constituent
    UNION ALL SELECT 7, 'Prospect.DimProspect', count(*) FROM dim_prospect
    UNION ALL SELECT 8, 'Prospect.DimProspectDemographic', count(*) FROM dim_prospect_demographic
)
ORDER BY pos
"""
