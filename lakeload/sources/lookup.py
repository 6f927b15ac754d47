"""Static CSV lookup tables, parsed strictly.

A lookup file is small and hand-edited, so it is parsed with a fixed schema and
fails loudly: a field that does not fit its type, or a line with the wrong number
of fields, stops the load instead of turning into a null. Quoting follows
RFC 4180: a field in double quotes may hold commas, and a doubled quote inside it
stands for one quote. Field text is otherwise kept exactly, blanks included.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from lakeload.functions.text import is_blank

# CSV options shared by file reads and line parsing: strict, RFC 4180 quoting.
CSV_OPTIONS = {"mode": "FAILFAST", "quote": '"', "escape": '"', "sep": ","}


class LookupFormatError(ValueError):
    """The lookup file does not have the expected header."""


def _schema(schema: StructType | str) -> StructType:
    return schema if isinstance(schema, StructType) else StructType.fromDDL(schema)


def no_silent_nulls(df: DataFrame, schema: StructType) -> DataFrame:
    """Keep empty text fields as empty strings and fail on an empty field of any other type.

    A lookup file has no null marker, so a parsed null can only come from an empty
    field: for text that is the empty string, and for a number it is an error.
    """
    cols = []
    for f in schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, StringType):
            cols.append(F.coalesce(c, F.lit("")).alias(f.name))
        else:
            cols.append(F.when(c.isNull(), F.raise_error(F.lit(f"empty value in lookup column {f.name}"))).otherwise(c).alias(f.name))
    return df.select(*cols)


def read_csv_lookup(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a CSV file with a header row under a fixed schema.

    ``enforceSchema=false`` makes Spark check the header's names against the schema.
    """
    st = _schema(schema)
    df = spark.read.schema(st).options(header="true", enforceSchema="false", **CSV_OPTIONS).csv(path)
    return no_silent_nulls(df, st)


def parse_csv_lines(
    lines: DataFrame,
    schema: StructType | str,
    line_col: str = "line",
    order_col: str = "line_no",
    check_header: bool = True,
) -> DataFrame:
    """Parse a table of CSV text lines, one row per line, into typed rows.

    ``order_col`` is the 1-based line position; line 1 is the header, and lines
    that are empty are skipped. A line of blanks has too few fields and fails the job.
    With ``check_header`` the header's fields must equal the schema's names
    (case ignored); this reads the single header line on the Spark driver.
    """
    st = _schema(schema)
    header = lines.where(F.col(order_col) == 1)
    if check_header:
        rows = header.select(line_col).limit(2).collect()
        if len(rows) != 1:
            raise LookupFormatError("the file has no header line")
        names = [f.strip() for f in _split_header(rows[0][0])]
        expected = [f.name for f in st.fields]
        if [n.lower() for n in names] != [n.lower() for n in expected]:
            raise LookupFormatError(f"header {names} does not match {expected}")
    body = lines.where((F.col(order_col) > 1) & (F.col(line_col) != ""))
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in st.fields)
    blank = F.raise_error(F.concat(F.lit("blank line "), F.col(order_col)))
    parsed = F.when(is_blank(F.col(line_col)), blank).otherwise(F.from_csv(F.col(line_col), ddl, CSV_OPTIONS))
    typed = body.select(parsed.alias("r")).select(*[F.col(f"r.{f.name}").alias(f.name) for f in st.fields])
    return no_silent_nulls(typed, st)


def _split_header(line: str) -> list[str]:
    import csv

    return next(csv.reader([line]))


def force_parse(df: DataFrame) -> Column:
    """An aggregate that reads every field of every row, so a strict parse fails now.

    A sum of row hashes cannot be simplified away by the optimizer, unlike a count.
    """
    return F.sum(F.hash(*[F.col(c) for c in df.columns]).cast("bigint"))
