"""Full-load and masking engine for copying warehouse tables into a Parquet lake.

A table load is a small declarative spec (:class:`lakeload.plans.specs.TableSpec`):
which source table to read, which columns to keep or drop, which columns to mask
when the run asks for it, and which audit labels to stamp. Loads group into jobs
that refresh every table of one source database in a fixed order. Beside the loads,
the package holds the data-quality and analytic queries that the lake's users run
over the same tables.

Everything runs on Spark's DataFrame API: scans, projections and literal columns
for the loads; joins, aggregations and iterative label propagation for the
analytic queries.
"""

__version__ = "0.1.0"

from lakeload.plans.loads import PreflightError, build_load, load_table, preflight, run_job
from lakeload.plans.specs import ALL_TABLES, PROSPECTS, WAREHOUSE, JobSpec, TableSpec
from lakeload.sources import JdbcSource, ParquetExtracts, SourceTable, SplitSpec

__all__ = [
    "ALL_TABLES",
    "JdbcSource",
    "JobSpec",
    "ParquetExtracts",
    "PROSPECTS",
    "PreflightError",
    "SourceTable",
    "SplitSpec",
    "TableSpec",
    "WAREHOUSE",
    "build_load",
    "load_table",
    "preflight",
    "run_job",
]
