"""Drawing documents from a corpus so that their words resemble those of a target collection.

Words are counted in hashed buckets, over the whole corpus and over the target. A bucket's gain is the
log-ratio of its two shares, and a document weighs the sum of its words' gains. With Gumbel noise added to the
weights, the highest scores are a sample without replacement in proportion to the importance of each document. The
noise depends on the document's id and a seed alone, so a draw can be repeated.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.llm.common import stored, table, text_or_empty
from lakeload.llm.radix_sort import with_positions

BUCKETS = 10_000
MIN_WORDS = 20
PERCENT = 10
SEED = 2024
_CHUNK_BYTES = 1 << 20
# Lower-cases A-Z; every other ASCII character but digits and letters separates words.
_WORD_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()


def word_buckets(text: bytes, buckets: int = BUCKETS) -> Iterator[np.ndarray]:
    """Buckets of a text's words in order, some words at a time."""
    text, start = text.translate(_WORD_BYTES), 0
    while start < len(text):
        end = text.find(b" ", start + _CHUNK_BYTES)
        end = len(text) if end < 0 else end
        words = text[start:end].split()
        yield np.fromiter(map(crc32, words), np.int64, len(words)) % buckets
        start = end


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many words of all ``text`` values fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch.column("text"):
                for found in word_buckets(text.as_py(), buckets):
                    seen += np.bincount(found, minlength=buckets)
        used = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(seen[used])], names=["bucket", "n"])

    by_task = texts.select(text_or_empty().cast("binary").alias("text")).mapInArrow(count, "bucket bigint, n bigint")
    found = by_task.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(buckets, np.int64)
    counts[found["bucket"].to_numpy()] = found["n"].to_numpy()
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log-ratio of each bucket's share in the target and in the corpus, one word added to every bucket."""
    in_corpus, in_target = float(corpus.sum() + len(corpus)), float(target.sum() + len(target))
    ratio = lambda s, t: (t + 1.0) * in_corpus / ((s + 1.0) * in_target)
    return np.array([math.floor(1000 * math.log(ratio(s, t))) for s, t in zip(corpus.tolist(), target.tolist(), strict=True)], np.int64)


def weighted(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """``doc_id``, ``n_features`` (words) and ``weight`` (sum of their gains) of each document."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, weights = [], []
            for text in batch.column("text"):
                found = list(word_buckets(text.as_py(), len(gains)))
                sizes.append(sum(map(len, found)))
                weights.append(sum(int(gains[f].sum()) for f in found))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(weights, pa.int64())], names=["doc_id", "n_features", "weight"]
            )

    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), text_or_empty().cast("binary").alias("text"))
    return rows.mapInArrow(weigh, "doc_id bigint, n_features bigint, weight bigint")


def _noise(seed: int) -> Column:
    """Thousandths of a Gumbel variate from a hash of the seed and ``doc_id``."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256), 1, 8)
    uniform = (F.conv(digits, 16, 10).cast("double") + 0.5) / F.lit(float(1 << 32))
    return F.floor(-1000 * F.log(-F.log(uniform)))


def importance_ranks(docs: DataFrame, target: DataFrame, percent: int = PERCENT, min_words: int = MIN_WORDS, seed: int = SEED) -> DataFrame:
    """Score ``docs`` (``doc_id``, ``text``) by their likeness to the texts of ``target`` and draw the highest scores.

    Returns one row per input row: ``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank``, which counts the drawn
    documents from 1 and is null for others. ``percent`` of the documents with at least ``min_words`` words are drawn,
    rounded down; equal scores go to the smaller ``doc_id``.

    A text without words, an empty and a null one weigh nothing and are never drawn. A null ``doc_id`` has no noise:
    its score is null and it isn't drawn. Repeated rows have equal scores and ranks of their own. Without target texts
    rare words weigh most. Other columns are ignored; an empty table gives no rows.
    """
    gains = bucket_gains(bucket_counts(docs), bucket_counts(target))
    scored = stored(weighted(docs, gains).withColumn("score", F.col("weight") + _noise(seed)))
    takes_part = F.coalesce((F.col("n_features") >= min_words) & F.col("score").isNotNull(), F.lit(False))
    ranked = with_positions(scored.where(takes_part), [("score", True), ("doc_id", False)])
    drawn = ranked.count() * percent // 100
    rank = F.when(F.col("position") < drawn, F.col("position") + 1)
    others = scored.where(~takes_part).withColumn("rank", F.lit(None).cast("bigint"))
    return ranked.withColumn("rank", rank).drop("position").unionByName(others)


def resampled(docs: DataFrame, target: DataFrame, percent: int = PERCENT, min_words: int = MIN_WORDS, seed: int = SEED) -> DataFrame:
    """The rows of ``docs`` that :func:`importance_ranks` draws, all columns kept; rows under one drawn ``doc_id`` stay together."""
    drawn = importance_ranks(docs, target, percent, min_words, seed).where("rank IS NOT NULL").select("doc_id").distinct()
    return docs.join(drawn, "doc_id", "left_semi").select(docs.columns)


def documents_like_benchmark(spark: SparkSession, source_dir: str) -> DataFrame:
    """Importance of all ``documents`` for the ``benchmark`` texts, with the ranks of the tenth that is drawn."""
    return importance_ranks(table(spark, source_dir, "documents"), table(spark, source_dir, "benchmark"))
