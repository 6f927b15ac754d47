"""Exact duplicates, found with counting quotient filters and confirmed byte by byte.

A document's fingerprint is cut into a *quotient* (its high bits) and a
*remainder*. Every task builds one counting quotient filter over its rows: for
each occupied quotient, the sorted remainders with their counts. Filters of the
same range of quotients merge losslessly, as sorted lists of remainders whose
counts add up. Only documents whose fingerprint was counted more than once have
their text shuffled and compared; everything else is settled by the few bytes of
its fingerprint.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.llm.common import document_key, keep_one_row_each, probably_in, stored, table, text_or_empty
from lakeload.operators.skew import lookup_join

QUOTIENT_BITS = 20
REMAINDER_BITS = 32
FINGERPRINT_BITS = QUOTIENT_BITS + REMAINDER_BITS
# Filters are merged in ranges of quotients that hold about this many fingerprints.
FINGERPRINTS_PER_RANGE = 1 << 16
SPACES = r"[\x20\x09-\x0D]+"
FILTER_SCHEMA = "range int, quotients binary, runs binary, remainders binary, counts binary"


def _count(fingerprints: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct fingerprints in order, with their counts added up."""
    order = np.argsort(fingerprints, kind="stable")
    fingerprints, counts = fingerprints[order], counts[order]
    first = np.flatnonzero(np.r_[True, fingerprints[1:] != fingerprints[:-1]]) if len(fingerprints) else order
    return fingerprints[first], np.add.reduceat(counts, first) if len(first) else counts


def pack_filter(fingerprints: np.ndarray, counts: np.ndarray) -> dict[str, bytes]:
    """A counting quotient filter of sorted distinct fingerprints: run lengths by quotient, then remainders."""
    quotients, runs = np.unique(fingerprints >> REMAINDER_BITS, return_counts=True)
    return {
        "quotients": quotients.astype("<u4").tobytes(),
        "runs": runs.astype("<u4").tobytes(),
        "remainders": (fingerprints & ((1 << REMAINDER_BITS) - 1)).astype("<u4").tobytes(),
        "counts": counts.astype("<i8").tobytes(),
    }


def unpack_filter(packed: dict[str, bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The fingerprints and counts of a packed filter."""
    quotients = np.frombuffer(packed["quotients"], "<u4").astype(np.int64)
    runs = np.frombuffer(packed["runs"], "<u4")
    remainders = np.frombuffer(packed["remainders"], "<u4").astype(np.int64)
    return (np.repeat(quotients, runs) << REMAINDER_BITS) | remainders, np.frombuffer(packed["counts"], "<i8")


def repeated_fingerprints(fingerprints: DataFrame, n_ranges: int) -> DataFrame:
    """Fingerprints (column ``fingerprint``) that occur more than once, through merged filters."""
    shift = FINGERPRINT_BITS - int(math.log2(n_ranges))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, counts = np.empty(0, np.int64), np.empty(0, np.int64)
        for batch in batches:
            new = batch.column(0).to_numpy(zero_copy_only=False)
            seen, counts = _count(np.r_[seen, new], np.r_[counts, np.ones(len(new), np.int64)])
        cuts = [*np.flatnonzero(np.diff(seen >> shift, prepend=-1)), len(seen)]
        for a, b in itertools.pairwise(cuts):
            row = {"range": int(seen[a] >> shift), **pack_filter(seen[a:b], counts[a:b])}
            yield pa.RecordBatch.from_pylist([row], pa.schema([("range", pa.int32())] + [(k, pa.binary()) for k in list(row)[1:]]))

    def merge(filters: pa.Table) -> pa.Table:
        seen, counts = np.empty(0, np.int64), np.empty(0, np.int64)
        parts = [unpack_filter(row) for row in filters.to_pylist()]
        seen, counts = _count(np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts]))
        return pa.table({"fingerprint": seen[counts > 1]})

    filters = fingerprints.select("fingerprint").mapInArrow(build, FILTER_SCHEMA)
    return filters.groupBy("range").applyInArrow(merge, "fingerprint bigint")


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Group documents whose texts are equal once every space, tab and line break is deleted.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Returns one row per
    input row: ``doc_id``, ``keep_id`` (the document of its group that stays),
    ``group_size``, ``kept``, ``text_sha256`` (of the text without white space) and
    ``key`` (:func:`lakeload.llm.common.document_key`).

    The longest original text stays, then the smallest ``doc_id``. A null text counts
    as empty, and empty texts are equal to each other. A null ``doc_id`` is larger than
    any other. Of rows repeated as a whole exactly one is kept. An empty table gives no rows.
    """
    squeezed = F.regexp_replace(text_or_empty(), SPACES, "")
    base = docs.select("doc_id", F.length(text_or_empty()).alias("n_chars"), document_key().alias("key"), F.sha2(squeezed, 256).alias("text_sha256"))
    fingerprint = F.shiftrightunsigned(F.xxhash64("text_sha256"), 64 - FINGERPRINT_BITS)
    base = stored(base.withColumn("fingerprint", fingerprint).withColumn("row", F.monotonically_increasing_id()))
    n_ranges = 1 << min(QUOTIENT_BITS, max(0, math.ceil(math.log2(max(base.count(), 1) / FINGERPRINTS_PER_RANGE))))
    repeated = stored(repeated_fingerprints(base, n_ranges))

    # Byte verification: only texts with a repeated fingerprint are shuffled.
    texts = docs.select(squeezed.alias("squeezed")).withColumn("text_sha256", F.sha2("squeezed", 256)).withColumn("fingerprint", fingerprint)
    candidates = probably_in(texts, "fingerprint", repeated).join(repeated, "fingerprint", "left_semi")
    groups = candidates.groupBy("text_sha256", "squeezed").agg(F.count(F.lit(1)).alias("group_size")).where("group_size > 1")

    first = F.min(F.struct(-F.col("n_chars"), F.col("doc_id").isNull(), "doc_id", "row"))
    stays = base.join(repeated, "fingerprint", "left_semi").groupBy("text_sha256").agg(first.alias("first"))
    stays = stays.join(groups.select("text_sha256", "group_size"), "text_sha256")
    out = lookup_join(base, stays, "text_sha256", "left")
    alone = F.col("group_size").isNull()
    return out.select(
        "doc_id",
        F.when(alone, F.col("doc_id")).otherwise(F.col("first.doc_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("bigint").alias("group_size"),
        (alone | (F.col("row") == F.col("first.row"))).alias("kept"),
        "text_sha256",
        "key",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of :func:`exact_duplicates`, all columns kept."""
    return keep_one_row_each(docs, exact_duplicates(docs).where("kept"))


def document_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which of the ``documents`` are exact copies, and which copy of each stays."""
    return exact_duplicates(table(spark, source_dir, "documents")).drop("key")
