"""Global ranks by a distributed radix sort: stable counting-sort passes over the digits of integer keys.

The least significant digit comes first. In each pass rows are counted by digit and by part, a part
being a run of neighbours in the order of the pass before. Prefix sums of these counts say where
the rows of each digit and part begin, and a row's rank within them gives its new place. The parts are
equally large in every pass, so no value of a key can gather more than one part in a task.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeload.llm.common import stored

DIGIT_BITS = 12
PART_BITS = 18


def _digits(key: str, descending: bool, low: int, high: int) -> Iterator[Column]:
    """The digits of a key between ``low`` and ``high``, the least significant first; none if all rows agree."""
    if high - low < 1 << 63:
        value, bits = (F.lit(high) - F.col(key) if descending else F.col(key) - F.lit(low)), (high - low).bit_length()
    else:  # such a difference has no room in 64 bits; with the sign turned they sort as unsigned numbers
        value, bits = F.col(key).bitwiseXOR(F.lit((1 << 63) - 1 if descending else -1 << 63)), 64
    for shift in range(0, bits, DIGIT_BITS):
        yield F.shiftrightunsigned(value, shift).bitwiseAND(F.lit((1 << DIGIT_BITS) - 1)).cast("int")


def _counting_pass(rows: DataFrame, digit: Column) -> DataFrame:
    """Give each row its place after a stable sort by one digit."""
    before = lambda window: F.coalesce(F.sum("count").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    rows = rows.withColumns({"_digit": digit, "_part": F.shiftright("position", PART_BITS)})
    counts = rows.groupBy("_digit", "_part").count()
    # One row for each of at most 2**DIGIT_BITS digits.
    digits = counts.groupBy("_digit").agg(F.sum("count").alias("count")).select("_digit", before(Window.orderBy("_digit")).alias("_first"))
    within = counts.select("_digit", "_part", before(Window.partitionBy("_digit").orderBy("_part")).alias("_offset"))
    starts = within.join(digits, "_digit").select("_digit", "_part", (F.col("_first") + F.col("_offset")).alias("_start"))
    rank = F.row_number().over(Window.partitionBy("_digit", "_part").orderBy("position")) - 1
    ranked = rows.withColumn("_rank", rank).join(starts, ["_digit", "_part"])
    return ranked.withColumn("position", F.col("_start") + F.col("_rank")).drop("_digit", "_part", "_rank", "_start")


def with_positions(rows: DataFrame, keys: Sequence[tuple[str, bool]]) -> DataFrame:
    """Add ``position``: 0, 1, 2... in the order of ``keys``, pairs of an integer column without nulls and whether it descends.

    The first key counts most. Rows that agree in all keys get places in an arbitrary order. The names
    ``_digit``, ``_part``, ``_rank``, ``_start`` are taken. An empty table gives no rows.
    """
    rows = stored(rows.withColumn("position", F.monotonically_increasing_id()))
    bounds = rows.agg(*[f(key).alias(f"{i}{f.__name__}") for i, (key, _) in enumerate(keys) for f in (F.min, F.max)]).first()
    if bounds[0] is None:
        return rows
    digits = [d for i in reversed(range(len(keys))) for d in _digits(*keys[i], bounds[2 * i], bounds[2 * i + 1])]
    for digit in digits or [F.lit(0)]:
        rows = stored(_counting_pass(rows, digit))
    return rows
