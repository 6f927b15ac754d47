"""Relational sources read over JDBC.

One :class:`JdbcSource` stands for one database. Reads stay lazy until a write
asks for rows; projections made later are pruned into the query Spark sends, so
columns that a load does not keep never leave the database.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameReader, SparkSession

from lakeload.sources.base import SourceTable, SplitSpec


@dataclass(frozen=True)
class JdbcSource:
    """Connection settings of one source database.

    ``url`` is a full JDBC URL that already selects the database, for example
    ``jdbc:sqlserver://host:1433;databaseName=Sales;``. The password is kept out
    of ``repr`` so that it never reaches a log line.
    """

    url: str
    user: str | None = None
    password: str | None = field(default=None, repr=False)
    driver: str | None = None
    fetchsize: int | None = None
    options: Mapping[str, str] = field(default_factory=dict)

    def reader_options(self) -> dict[str, str]:
        opts = {"url": self.url}
        if self.user is not None:
            opts["user"] = self.user
        if self.password is not None:
            opts["password"] = self.password
        if self.driver is not None:
            opts["driver"] = self.driver
        if self.fetchsize:
            opts["fetchsize"] = str(int(self.fetchsize))
        opts.update({k: str(v) for k, v in self.options.items()})
        return opts

    def _reader(self, spark: SparkSession, split: SplitSpec | None) -> DataFrameReader:
        reader = spark.read.format("jdbc").options(**self.reader_options())
        if split is not None and split.pieces > 1:
            # Spark turns these into one query per range, each on its own connection.
            # Nulls go to the first range and values outside the bounds to the edge
            # ranges, so the union is always the whole table.
            reader = reader.options(
                partitionColumn=split.column,
                lowerBound=str(split.bounds()[0]),
                upperBound=str(split.bounds()[1]),
                numPartitions=str(split.pieces),
            )
        return reader

    def read_table(self, spark: SparkSession, name: str, split: SplitSpec | None = None) -> DataFrame:
        """Every row and column of a schema-qualified table."""
        return self._reader(spark, split).option("dbtable", name).load()

    def read_query(
        self, spark: SparkSession, sql: str, split: SplitSpec | None = None, alias: str = "q"
    ) -> DataFrame:
        """The result of a ``SELECT`` that runs inside the database, passed on untouched.

        It is wrapped as a derived table rather than sent with the ``query`` option,
        because only ``dbtable`` can be combined with a split.
        """
        return self._reader(spark, split).option("dbtable", f"({sql}) {alias}").load()

    def read(self, spark: SparkSession, table: SourceTable, split: SplitSpec | None = None) -> DataFrame:
        return self.read_table(spark, table.qualified, split)

    def key_bounds(self, spark: SparkSession, table: SourceTable, column: str) -> tuple[int | None, int | None]:
        """Smallest and largest value of a key, computed inside the database (one row back)."""
        row = self.read_query(spark, f"SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table.qualified}").first()
        return row[0], row[1]
