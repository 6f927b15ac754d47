"""Parquet extracts: a folder holding one ``<name>.parquet`` per source table.

This is how source tables arrive when the database is unloaded to files first,
and how the analytic queries read the same tables the loads copy.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.sources.base import SourceTable, SplitSpec


@dataclass(frozen=True)
class ParquetExtracts:
    """A folder of Parquet extracts, one per source table.

    Spark already reads Parquet in parallel, one task per file block, so jobs do
    not split these reads further. An explicit key-range split (``read`` with a
    ``SplitSpec``) is one pushed-down scan per range: row groups whose statistics
    miss a range are skipped, which makes it cheap when the extract is written in
    key order and a full scan per piece when it is not.
    """

    folder: str
    suffix: str = ".parquet"
    parallel_scan = True

    def path(self, name: str) -> str:
        """Where one table's extract lives: ``<folder>/<name><suffix>``, a file or a folder of parts."""
        return f"{self.folder.rstrip('/')}/{name}{self.suffix}"

    def table(self, spark: SparkSession, name: str) -> DataFrame:
        """One extract by file name."""
        return spark.read.parquet(self.path(name))

    def read(self, spark: SparkSession, table: SourceTable, split: SplitSpec | None = None) -> DataFrame:
        df = self.table(spark, table.extract)
        if split is None or split.pieces == 1:
            return df
        # Each piece is its own scan with its range pushed into the Parquet reader,
        # the file-side twin of one JDBC query per range. Row groups whose min/max
        # statistics miss the range are skipped without being decoded.
        pieces = [df.where(p) for p in split.predicates()]
        return reduce(DataFrame.unionAll, pieces)

    def key_bounds(self, spark: SparkSession, table: SourceTable, column: str) -> tuple[int | None, int | None]:
        """Smallest and largest value of a key (one small aggregate, one row back)."""
        row = self.read(spark, table).agg(F.min(column), F.max(column)).first()
        return row[0], row[1]
