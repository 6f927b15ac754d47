"""What several corpus operators share: reading tables, storing results between steps, keeping rows."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeload.plans.loads import shared_folder


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One Parquet table of a source folder."""
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def stored(df: DataFrame) -> DataFrame:
    """Write the rows to a fresh table in the cluster's shared folder and read them back.

    This cuts the lineage: later steps reread files that every executor can reach,
    so a lost executor costs only its running tasks, and only the columns a step
    needs are read.
    """
    path = f"{shared_folder(df.sparkSession)}/step-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def row_key() -> Column:
    """Tells documents apart by a 64-bit hash of id and text; only rows repeated in both share it, but for chance."""
    return F.xxhash64("doc_id", "text")


def document_key() -> Column:
    """Like :func:`row_key`, but documents with different ids never share it, however many there are."""
    return F.concat_ws(":", F.col("doc_id").cast("string"), F.xxhash64("text").cast("string"))


def keep_one_row_each(docs: DataFrame, winners: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose :func:`document_key` is in ``winners`` (column ``key``), once per key.

    All columns of ``docs`` stay as they are, whatever their names: they travel in
    one struct beside the key.
    """
    rows = docs.select(F.struct("*").alias("doc"), document_key().alias("key"))
    once = Window.partitionBy("key").orderBy("key")
    return (
        rows.join(winners.select("key").distinct(), "key", "left_semi")
        .withColumn("copy", F.row_number().over(once))
        .where("copy = 1")
        .select("doc.*")
    )


def _in_buckets(df: DataFrame, column: str, keys: DataFrame, how: str) -> DataFrame:
    """Join with the hash buckets of ``keys``: at most ``2**18`` numbers are broadcast, whatever the size of ``keys``."""
    bucket = F.pmod(F.xxhash64(column), F.lit(1 << 18)).cast("int")
    buckets = keys.select(bucket.alias("bucket")).distinct()
    return df.withColumn("bucket", bucket).join(F.broadcast(buckets), "bucket", how).drop("bucket")


def probably_in(df: DataFrame, column: str, keys: DataFrame) -> DataFrame:
    """Rows of ``df`` whose ``column`` may be in the column of the same name of ``keys``; it loses no match.

    It goes before an exact join and spares most rows that match nothing the shuffle.
    """
    return _in_buckets(df, column, keys, "left_semi")


def surely_not_in(df: DataFrame, column: str, keys: DataFrame) -> DataFrame:
    """The rows that :func:`probably_in` leaves out."""
    return _in_buckets(df, column, keys, "left_anti")


def smallest_reachable(linked: np.ndarray) -> np.ndarray:
    """For each index of a symmetric boolean matrix the smallest index reachable through links, itself included."""
    np.fill_diagonal(linked, True)
    label = np.arange(len(linked))
    while True:
        lower = np.where(linked, label, len(linked)).min(axis=1, initial=len(linked))
        if (lower == label).all():
            return label
        label = lower


def in_chunks(sizes: Sequence[int], limit: int) -> Iterator[tuple[int, int]]:
    """Cut a sequence of items into runs of at most ``limit`` bytes in all, at least one item each."""
    start, total = 0, 0
    for i, size in enumerate(sizes):
        if i > start and total + size > limit:
            yield start, i
            start, total = i, 0
        total += size
    if start < len(sizes):
        yield start, len(sizes)
