"""Tables that are DataFrames already, for loads whose rows were filtered or repaired on the way."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.sources.base import SourceTable, SplitSpec


@dataclass(frozen=True)
class FrameSource:
    """DataFrames by the name of their extract. They are read as they are, so a split changes nothing."""

    frames: Mapping[str, DataFrame]
    parallel_scan = True

    def read(self, spark: SparkSession, table: SourceTable, split: SplitSpec | None = None) -> DataFrame:
        return self.frames[table.extract]

    def key_bounds(self, spark: SparkSession, table: SourceTable, column: str) -> tuple[int | None, int | None]:
        row = self.read(spark, table).agg(F.min(column), F.max(column)).first()
        return row[0], row[1]
