"""Near-duplicate embeddings by cosine similarity: a filter by short vectors, then an exact comparison.

Vectors are rotated, which spreads their length evenly over the dimensions. A short vector holds the first of them and,
as its last number, the length of the rest. The cosine of two vectors is never above the product of their
short ones, so pairs of short vectors with a lower product are settled. The few others form clusters, and only within
a cluster are whole vectors brought together and compared over all dimensions.

All short vectors of a label are compared, in large parts of which each pair meets once. That moves little data, but
its work grows with the square of a label's vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.llm.common import stored, table
from lakeload.operators.components import connected_components

MIN_COSINE = 0.98
SHORT_DIMENSIONS = 24
# Short vectors are kept as 16-bit numbers, which changes a product by less than this.
_SHORT_SLACK = 0.002
# A label's short vectors are cut into parts of at most the larger size, and up to four parts even if they are smaller.
SHORT_PART, SMALL_SHORT_PART = 1 << 18, 1 << 12
# Clusters with more vectors are cut into parts of about this size.
CELL_PART = 1 << 15
_TILE = 512
_PAIRS_AT_ONCE = 1 << 20


@lru_cache
def _rotation(n: int) -> np.ndarray:
    """A fixed random rotation of ``n`` dimensions."""
    return np.linalg.qr(np.random.default_rng(8).normal(size=(n, n)))[0]


def _units(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def short_vectors(vectors: np.ndarray) -> np.ndarray:
    """Unit vectors of at most ``SHORT_DIMENSIONS`` whose products are not below the cosines of ``vectors``, but for rounding."""
    units = _units(vectors)
    if units.shape[1] > SHORT_DIMENSIONS:
        first = units @ _rotation(units.shape[1])[:, : SHORT_DIMENSIONS - 1]
        rest = np.sqrt(np.maximum(1 - (first**2).sum(axis=1, keepdims=True), 0))
        units = np.hstack([first, rest])
    return units.astype(np.float16)


def _matrix(embeddings: pa.Array) -> np.ndarray:
    """Vectors of one length as rows; null components become NaN."""
    return embeddings.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(embeddings), -1)


def _shorten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The short vector of every usable vector."""
    for batch in batches:
        sizes = pc.list_value_length(batch.column("embedding")).to_numpy()
        for size in np.unique(sizes):
            same = batch.filter(pa.array(sizes == size))
            vectors = _matrix(same.column("embedding"))
            usable = np.isfinite(vectors).all(axis=1) & vectors.any(axis=1)
            short = pa.array([v.tobytes() for v in short_vectors(vectors[usable])], pa.binary())
            same = same.filter(pa.array(usable))
            yield pa.RecordBatch.from_arrays([same.column("group"), same.column("row"), short], names=["group", "row", "short"])


def _merge(label: np.ndarray, pairs: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """Join the sets of each pair; ``label`` holds the smallest index of every index's set."""
    i, j = (np.concatenate(side) for side in zip(*pairs, strict=True))
    while True:
        a, b = label[i], label[j]
        if (a == b).all():
            return label
        np.minimum.at(label, np.maximum(a, b), np.minimum(a, b))
        while (label[label] != label).any():
            label = label[label]


def compare(units: np.ndarray, part: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Link vectors whose product is at least ``least``: each one's number of links, and the smallest index it reaches.

    With two parts at hand, which follow one another, only pairs across them are compared.
    """
    n, cut = len(units), int(np.searchsorted(part, part[0], side="right"))
    across = cut < n
    links, label, pairs, waiting = np.zeros(n, np.int64), np.arange(n), [], 0
    for a in range(0, cut, _TILE):
        a_end = min(a + _TILE, cut)
        for b in range(cut if across else a, n, _TILE):
            product = units[a:a_end] @ units[b : b + _TILE].T
            if product.max() < least:
                continue
            close = product >= least
            if a == b:
                close = np.triu(close, 1)
            links[a:a_end] += close.sum(axis=1)
            links[b : b + _TILE] += close.sum(axis=0)
            i, j = np.nonzero(close & (label[a:a_end, None] != label[b : b + _TILE]))
            pairs.append((i + a, j + b))
            waiting += len(i)
            if waiting > _PAIRS_AT_ONCE:
                label, pairs, waiting = _merge(label, pairs), [], 0
    return links, _merge(label, pairs) if pairs else label


def _meetings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows with equal ``group``, ``low`` and ``high``, which follow one another, as one table each if there are several."""
    waiting, last = [], None
    for batch in batches:
        keys = [batch.column(k) for k in ("group", "low", "high")]
        changes = [pc.not_equal(k[1:], k[:-1]).to_numpy(zero_copy_only=False) for k in keys]
        for start, end in pairwise([0, *(np.flatnonzero(np.any(changes, axis=0)) + 1).tolist(), len(batch)]):
            if start == end:
                continue
            if start or last != [k[0].as_py() for k in keys]:
                if sum(map(len, waiting)) > 1:
                    yield pa.Table.from_batches(waiting)
                waiting = []
            waiting.append(batch.slice(start, end - start))
        if len(batch):
            last = [k[-1].as_py() for k in keys]
    if sum(map(len, waiting)) > 1:
        yield pa.Table.from_batches(waiting)


def _cluster(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of rows that connect all those whose short vectors are close."""
    for rows in _meetings(batches):
        short = np.frombuffer(b"".join(rows["short"].to_pylist()), np.float16).reshape(len(rows), -1).astype(np.float32)
        _, label = compare(short, rows["part"].to_numpy(), MIN_COSINE - _SHORT_SLACK)
        row, linked = rows["row"].to_numpy(), np.flatnonzero(label != np.arange(len(label)))
        yield pa.RecordBatch.from_arrays([pa.array(row[linked]), pa.array(row[label[linked]])], names=["src", "dst"])


def _link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the whole vectors of each cluster: links of every row, and pairs of ids that connect the linked ones."""
    for rows in _meetings(batches):
        units = _units(_matrix(rows["embedding"].combine_chunks()))
        links, label = compare(units, rows["part"].to_numpy(), MIN_COSINE)
        row, vec_id, linked = rows["row"].to_numpy(), rows["vec_id"].to_numpy(), np.flatnonzero(links)
        columns = [row[linked], links[linked], vec_id[linked], vec_id[label[linked]]]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["row", "links", "src", "dst"])


def _bring_together(rows: DataFrame, parts: Column) -> DataFrame:
    """Send rows to the tasks that compare their ``group``, cut into so many ``parts``; every two parts meet in one place."""
    dealt = rows.withColumn("parts", parts.cast("bigint")).withColumn("part", F.pmod(F.xxhash64("row"), "parts"))
    pairs = dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1)))
    pairs = pairs.withColumn("low", F.least("part", "other")).withColumn("high", F.greatest("part", "other")).drop("parts", "other")
    return pairs.repartition("group", "low", "high").sortWithinPartitions("group", "low", "high", "part")


def similar_vectors(vectors: DataFrame) -> DataFrame:
    """Link ``vectors`` (integer ``vec_id``, ``embedding``, ``label``) of equal labels whose cosine is at least 0.98.

    Returns one row per input row: ``vec_id``, ``n_links`` (other rows linked directly), ``component_id``
    (the smallest ``vec_id`` reachable through links, itself included) and ``kept`` (``vec_id = component_id``).

    Vectors that are null, empty, zero or hold null or non-finite components link with nothing, nor do
    those with a null label or ``vec_id`` or vectors of different lengths. Repeated rows link with each
    other. Other columns are ignored; an empty table gives no rows.
    """
    group = F.when(F.expr("vec_id IS NOT NULL AND label IS NOT NULL AND size(embedding) > 0"), F.concat_ws("/", F.col("label").cast("string"), F.size("embedding")))
    rows = stored(vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), "embedding", group.alias("group"), F.monotonically_increasing_id().alias("row")))
    usable = rows.where("group IS NOT NULL")
    # At most one in SMALL_SHORT_PART rows, so it is small enough for every task.
    large = usable.groupBy("group").agg(F.count(F.lit(1)).alias("size")).where(F.col("size") > SMALL_SHORT_PART)
    short = usable.select("group", "row", "embedding").mapInArrow(_shorten, "group string, row bigint, short binary")
    parts = F.greatest(F.ceil(F.col("size") / SHORT_PART), F.least(F.lit(4), F.ceil(F.col("size") / SMALL_SHORT_PART)))
    short = _bring_together(short.join(F.broadcast(large), "group", "left"), F.coalesce(parts, F.lit(1))).drop("size")
    clusters = connected_components(short.mapInArrow(_cluster, "src bigint, dst bigint"))

    members = rows.drop("group").join(clusters.select(F.col("node").alias("row"), F.col("component").alias("group"), "component_size"), "row")
    together = _bring_together(members, F.ceil(F.col("component_size") / CELL_PART)).drop("component_size")
    found = stored(together.mapInArrow(_link, "row bigint, links bigint, src bigint, dst bigint"))

    links = found.groupBy("row").agg(F.sum("links").alias("n_links"))
    labels = connected_components(found.select("src", "dst").where("src != dst")).select(F.col("node").alias("vec_id"), "component")
    component = F.coalesce("component", "vec_id")
    return rows.select("row", "vec_id").join(links, "row", "left").join(labels, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"), component.alias("component_id"), F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept")
    )


def embedding_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate components of the ``embeddings``."""
    return similar_vectors(table(spark, source_dir, "embeddings"))
