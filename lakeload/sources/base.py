"""What every table source offers: read one named table, optionally in key-range pieces."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class SourceTable:
    """One source relation under its two names.

    ``qualified`` is the schema-qualified name inside the source database (what a
    JDBC read asks for); ``extract`` is the file name of its landed copy (what a
    Parquet extract folder holds).
    """

    qualified: str
    extract: str


@dataclass(frozen=True)
class SplitSpec:
    """Read a table as ``pieces`` key ranges over ``column``.

    The bounds only spread the work: the first piece also takes values below
    ``lower`` and nulls, the last piece values at or above ``upper``, so no row is
    ever filtered out.
    """

    column: str
    lower: int
    upper: int
    pieces: int

    def __post_init__(self):
        if self.pieces < 1:
            raise ValueError("a split needs at least one piece")

    def bounds(self) -> tuple[int, int]:
        """The bounds in order, at least ``pieces`` keys apart, so that no piece is an empty range."""
        low, high = sorted((self.lower, self.upper))
        return low, max(high, low + self.pieces)

    def boundaries(self) -> list[int]:
        """The inner boundaries, strictly increasing and evenly spaced between the bounds."""
        low, high = self.bounds()
        return [low + (high - low) * i // self.pieces for i in range(1, self.pieces)]

    def predicates(self) -> list[Column]:
        """One predicate per piece; together they cover every row exactly once."""
        c = F.col(self.column)
        cuts = self.boundaries()
        if not cuts:
            return [F.lit(True)]
        preds = [(c < cuts[0]) | c.isNull()]
        for lo, hi in zip(cuts, cuts[1:]):
            preds.append((c >= lo) & (c < hi))
        preds.append(c >= cuts[-1])
        return preds


class TableSource(Protocol):
    """A database, or a folder of its extracts, that loads read from."""

    def read(self, spark: SparkSession, table: SourceTable, split: SplitSpec | None = None) -> DataFrame:
        """The whole table, lazily; with ``split``, as key-range pieces."""
        ...

    def key_bounds(self, spark: SparkSession, table: SourceTable, column: str) -> tuple[int | None, int | None]:
        """Smallest and largest value of a numeric key, for spreading a split read."""
        ...
