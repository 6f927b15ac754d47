"""Sources: relational databases over JDBC, Parquet extract folders and CSV lookups."""

from lakeload.sources.base import SourceTable, SplitSpec, TableSource
from lakeload.sources.extracts import ParquetExtracts
from lakeload.sources.frames import FrameSource
from lakeload.sources.jdbc import JdbcSource
from lakeload.sources.lookup import LookupFormatError, parse_csv_lines, read_csv_lookup

__all__ = [
    "FrameSource",
    "JdbcSource",
    "LookupFormatError",
    "ParquetExtracts",
    "SourceTable",
    "SplitSpec",
    "TableSource",
    "parse_csv_lines",
    "read_csv_lookup",
]
