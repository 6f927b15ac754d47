"""A nightly refresh that holds back tables whose source looks broken, since an overwrite would lose the last good copy.

Rows and values per column are counted in one pass over the source and one over the old snapshot.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.operators.audit import AUDIT_COLUMNS, RunTimestamp, run_timestamp
from lakeload.operators.sink import snapshot_exists, write_snapshot
from lakeload.plans import specs as S
from lakeload.plans.loads import build_load, check_sources, read_table_snapshot
from lakeload.sources.base import TableSource

# A source with a smaller share of the snapshot's rows is held back.
LEAST_SHARE = 0.5


def _filled(df: DataFrame) -> tuple[int, dict[str, int]]:
    """Rows, and values that aren't null by lower-case column name, audit columns aside."""
    columns = [c for c in df.columns if c not in AUDIT_COLUMNS]
    row = df.agg(F.count(F.lit(1)), *[F.count(F.col(f"`{c}`")) for c in columns]).first()
    return row[0], dict(zip(map(str.lower, columns), row[1:], strict=True))


def guarded_refresh(
    spark: SparkSession, source: TableSource, root: str, specs: Iterable[S.TableSpec] = S.ALL_TABLES, mask: object = "false", run_ts: RunTimestamp = None
) -> DataFrame:
    """Refresh each table unless its source has under half of the snapshot's rows or a column lost all of its values.

    Returns one row per table: ``TableName``, ``snapshot_rows`` of the last run, ``source_rows``, ``emptied_columns`` and
    ``published``. A table without a snapshot always loads. Held-back snapshots stay untouched.
    """
    specs, ts, report = list(specs), run_timestamp(run_ts), []
    check_sources(spark, source, specs)
    for spec in specs:
        fresh = build_load(source.read(spark, spec.source), spec, mask, ts)
        rows, filled = _filled(fresh)
        old_rows, old_filled = _filled(read_table_snapshot(spark, root, spec)) if snapshot_exists(spark, root, spec.area, spec.table) else (0, {})
        emptied = sum(1 for column, n in filled.items() if not n and old_filled.get(column))
        sound = rows >= LEAST_SHARE * old_rows and not emptied
        if sound:
            write_snapshot(fresh, root, spec.area, spec.table, staged=True)
        report.append((spec.table_name, old_rows, rows, emptied, sound))
    return spark.createDataFrame(report, "TableName string, snapshot_rows bigint, source_rows bigint, emptied_columns bigint, published boolean")
