"""The lake sink: each table is the latest full snapshot at ``<root>/<area>/<table>``."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def _check_segment(kind: str, value: str) -> str:
    if not value or value in (".", "..") or "/" in value or "\\" in value:
        raise ValueError(f"{kind} must be one plain folder name, got {value!r}")
    return value


def snapshot_path(root: str, area: str, table: str) -> str:
    """The folder of one lake table; area and table must be single, plain folder names.

    An overwrite deletes the folder first, so a name like ``..`` or ``a/b`` could
    otherwise point the delete at a parent or a sibling table.
    """
    if not root:
        raise ValueError("lake root must not be empty")
    return f"{root.rstrip('/')}/{_check_segment('area', area)}/{_check_segment('table', table)}"


def write_snapshot(
    df: DataFrame,
    root: str,
    area: str,
    table: str,
    max_records_per_file: int | None = None,
    fmt: str = "parquet",
    staged: bool = False,
) -> str:
    """Replace the whole snapshot of one table and leave every other table alone.

    An overwrite deletes the old snapshot before it writes, so a failure leaves neither. With ``staged`` the rows are
    first written to a folder beside the table, and only a complete copy is then published. Whatever fails in the
    source or the plan leaves the old snapshot as it was. ``df`` may then read the very snapshot it replaces. The
    price is a second write. If storage fails while the copy is published, the folder beside the table stays, whole.

    The write is one narrow stage: scan, project, write. An empty input leaves an
    empty table that still carries the full schema. Spark writes ``_SUCCESS`` only
    when every task has committed, which marks a whole snapshot.
    """
    path = snapshot_path(root, area, table)
    if staged:
        beside = f"{path}-staged-{uuid.uuid4().hex}"
        df.write.format(fmt).save(beside)
        df = df.sparkSession.read.format(fmt).schema(df.schema).load(beside)
    writer = df.write.mode("overwrite").format(fmt)
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", int(max_records_per_file))
    writer.save(path)
    if staged:
        files, folder = _located(df.sparkSession, beside)
        files.delete(folder, True)
    return path


def _located(spark: SparkSession, path: str):
    """The file system that holds a path, and the path as it takes it."""
    located = spark._jvm.org.apache.hadoop.fs.Path(path)
    return located.getFileSystem(spark._jsc.hadoopConfiguration()), located


def snapshot_exists(spark: SparkSession, root: str, area: str, table: str) -> bool:
    """Whether the lake has a snapshot of a table, empty ones included."""
    files, folder = _located(spark, snapshot_path(root, area, table))
    return files.exists(folder)


def read_snapshot(spark: SparkSession, root: str, area: str, table: str, fmt: str = "parquet") -> DataFrame:
    """Read one lake table back."""
    return spark.read.format(fmt).load(snapshot_path(root, area, table))
