"""Turning specs into snapshots: one table load, and a job of several.

A load is one narrow Spark stage: scan, project (keep or drop, mask, stamp), write
Parquet. Nothing is shuffled, no row passes through Python, and the columns a
load does not keep are pruned into the scan.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

from lakeload.operators.audit import RunTimestamp, add_audit, run_timestamp
from lakeload.operators.columns import MissingColumnError, drop_columns, keep_columns, resolve_names
from lakeload.operators.masking import apply_policy
from lakeload.operators.sink import read_snapshot, write_snapshot
from lakeload.plans.specs import JobSpec, TableSpec
from lakeload.sources.base import SplitSpec, TableSource


class PreflightError(ValueError):
    """One or more loads of a job name columns that their sources lack."""


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared scratch folder, as named by ``spark.checkpoint.dir``.

    When the session names none and runs with a local master, a fresh local folder
    is made and set as the checkpoint folder. A cluster session without one is an
    error: a machine-local folder would not be seen by the executors.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that every executor can reach")
    folder = tempfile.mkdtemp(prefix="lakeload-")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def lake_root(spark: SparkSession, root: str | None = None) -> str:
    """``root`` itself, or a fresh lake folder inside the shared scratch folder."""
    if root:
        return root
    return f"{shared_folder(spark)}/lake-{uuid.uuid4().hex}"


def spec_columns(spec: TableSpec) -> list[tuple[str, str]]:
    """Every (column, role) pair that a spec names: keep, mask and drop."""
    named = [(c, "keep") for c in spec.keep or ()]
    named += [(c, "mask") for c in spec.mask]
    named += [(c, "drop") for c in spec.drop]
    return named


PREFLIGHT_SCHEMA = StructType(
    [
        StructField("TableName", StringType(), False),
        StructField("column_name", StringType(), False),
        StructField("role", StringType(), False),
        StructField("present", BooleanType(), False),
        StructField("blocking", BooleanType(), False),
    ]
)


def preflight_rows(spec: TableSpec, source_columns: Iterable[str]) -> list[tuple[str, str, str, bool, bool]]:
    """Check each named column against the source's columns, ignoring case.

    A missing keep or mask column blocks the load; a missing drop column does not.
    """
    resolved = resolve_names(list(source_columns), [c for c, _ in spec_columns(spec)])
    rows = []
    for name, role in spec_columns(spec):
        present = resolved[name] is not None
        rows.append((spec.table_name, name, role, present, (not present) and role != "drop"))
    return rows


def preflight(spark: SparkSession, source: TableSource, specs: Iterable[TableSpec]) -> DataFrame:
    """Check every column the loads keep, mask or drop against its source schema.

    Only schemas are resolved; no data is read. The result has one row per named
    column, so it is sized by the catalog, not by the tables.
    """
    rows = []
    for spec in specs:
        rows += preflight_rows(spec, source.read(spark, spec.source).columns)
    return spark.createDataFrame(rows, PREFLIGHT_SCHEMA)


def check_sources(spark: SparkSession, source: TableSource, specs: Iterable[TableSpec]) -> None:
    """Raise :class:`PreflightError` naming every blocking column of every load."""
    problems = []
    for spec in specs:
        cols = source.read(spark, spec.source).columns
        blocking = [f"{name} ({role})" for _, name, role, _, block in preflight_rows(spec, cols) if block]
        if blocking:
            problems.append(f"{spec.table_name}: {', '.join(blocking)}")
    if problems:
        raise PreflightError("columns missing from the sources: " + "; ".join(problems))


def build_load(df: DataFrame, spec: TableSpec, mask: object, run_ts: RunTimestamp | Column) -> DataFrame:
    """The snapshot of one table as a lazy DataFrame: select, mask, stamp."""
    if spec.keep is not None:
        df = keep_columns(df, spec.keep, spec.table_name)
    if spec.drop:
        df = drop_columns(df, spec.drop)
    df = apply_policy(df, spec.mask, mask, spec.table_name)
    return add_audit(df, spec.job_name, spec.table_name, run_ts)


def load_table(
    spark: SparkSession,
    source: TableSource,
    spec: TableSpec,
    root: str,
    mask: object,
    run_ts: RunTimestamp | Column = None,
    split: SplitSpec | None = None,
    max_records_per_file: int | None = None,
    staged: bool = False,
) -> str:
    """Read one source table, build its snapshot and overwrite it in the lake; return the path.

    With ``staged``, a failed load keeps the old snapshot (see :func:`lakeload.operators.sink.write_snapshot`).
    """
    ts = run_timestamp(run_ts)
    df = build_load(source.read(spark, spec.source, split), spec, mask, ts)
    return write_snapshot(df, root, spec.area, spec.table, max_records_per_file, staged=staged)


def read_table_snapshot(spark: SparkSession, root: str, spec: TableSpec) -> DataFrame:
    """The lake copy of one table."""
    return read_snapshot(spark, root, spec.area, spec.table)


def snapshot_counts(spark: SparkSession, root: str, specs: Iterable[TableSpec]) -> DataFrame:
    """One row per table: its audit TableName and JobName and the rows in its written snapshot."""
    parts = [
        read_table_snapshot(spark, root, spec)
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(
            F.lit(spec.table_name).alias("TableName"),
            F.lit(spec.job_name).alias("JobName"),
            F.col("row_count"),
        )
        for spec in specs
    ]
    return reduce(DataFrame.unionAll, parts)


def split_for(spark: SparkSession, source: TableSource, spec: TableSpec, pieces: int | None) -> SplitSpec | None:
    """A key-range split of the spec's split column into ``pieces``, bounded by the key's actual range.

    None when no split is asked for, the spec has no split column, the source
    already reads in parallel (Parquet extracts), or the table is empty.
    """
    if not pieces or pieces <= 1 or spec.split_column is None or getattr(source, "parallel_scan", False):
        return None
    lo, hi = source.key_bounds(spark, spec.source, spec.split_column)
    if lo is None or hi is None:
        return None
    return SplitSpec(spec.split_column, int(lo), int(hi), int(pieces))


def run_job(
    spark: SparkSession,
    source: TableSource,
    job: JobSpec,
    root: str,
    mask: object,
    run_ts: RunTimestamp | Column = None,
    check_first: bool = True,
    max_records_per_file: int | None = None,
    pieces: int | None = None,
    staged: bool = False,
) -> DataFrame:
    """Refresh every table of a job, one after another, under one run timestamp.

    With ``check_first`` every source schema is checked before the first write, so
    a missing column stops the job before anything is overwritten. A failure while
    writing stops the job too; tables written before it keep their new snapshot,
    and a rerun rewrites every snapshot in full. With ``pieces``, each table is
    read as that many key ranges of its split column, in parallel; a database
    serves each range on its own connection. With ``staged`` the table at which a run fails keeps its
    old snapshot, too. Returns one summary row per table.
    """
    # Resolved once: every table of the run is stamped with the same instant.
    ts = run_timestamp(run_ts)
    if check_first:
        check_sources(spark, source, job.tables)
    for spec in job.tables:
        split = split_for(spark, source, spec, pieces)
        load_table(spark, source, spec, root, mask, ts, split=split, max_records_per_file=max_records_per_file, staged=staged)
    return snapshot_counts(spark, root, job.tables)


__all__ = [
    "MissingColumnError",
    "PreflightError",
    "build_load",
    "check_sources",
    "lake_root",
    "load_table",
    "preflight",
    "read_table_snapshot",
    "run_job",
    "shared_folder",
    "snapshot_counts",
]
