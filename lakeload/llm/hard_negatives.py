"""Hard negatives for contrastive training: rows of other labels that score almost as high as a positive.

Scores are inner products. One more component lifts all candidates to the same norm, which turns the highest
inner products into the smallest distances, and a cover tree holds the lifted candidates: each node knows
how far its rows lie from its centre at most, and each level roughly halves that radius. The radius bounds every
score below a node. A search goes down the most promising nodes first, leaves out those that lie outside the wanted
window of scores or below the best scores found, and computes the scores in the leaves exactly.

Candidates are cut into shards with a tree each, anchors into blocks. A task searches one shard for one block, so
its memory is bounded, and the best of all shards are merged by a window over a few rows per shard.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from heapq import heappop, heappush
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeload.llm.common import stored
from lakeload.operators.skew import lookup_join

SCALE = 256
POSITIVES = NEGATIVES = 5
# A negative scores at least this share of the positive's score, and at most as much.
MIN_PERCENT = 80
SHARD_ROWS = 1 << 17
LEAST_SHARDS = 8
BLOCK_QUERIES = 1 << 15
LEAF_ROWS = 128
_MOST_CHILDREN = 32
_NO_ID = np.iinfo(np.int64).max


@dataclass
class Node:
    centre: int
    radius: float
    rows: np.ndarray
    children: list[Node] = field(default_factory=list)


class CoverTree:
    """A cover tree over rows lifted to the same norm."""

    def __init__(self, rows: np.ndarray):
        norms = (rows**2).sum(axis=1)
        self.rows, self.top = rows, norms.max()
        self.lift = np.sqrt(self.top - norms)
        # Distances are differences of large numbers; this is far above their rounding error.
        self.slack = 1e-6 * np.sqrt(self.top) + 1e-9
        every = np.arange(len(rows))
        self.root, apart = self._node(0, every)
        waiting = [(self.root, apart)]
        while waiting:
            node, apart = waiting.pop()
            if len(node.rows) > LEAF_ROWS and node.radius > 2 * self.slack:
                parts = self._split(node, apart)
                node.children = [child for child, _ in parts]
                waiting += parts

    def _apart(self, centre: int, rows: np.ndarray) -> np.ndarray:
        inner = self.rows[rows] @ self.rows[centre] + self.lift[rows] * self.lift[centre]
        return np.sqrt(np.maximum(2 * (self.top - inner), 0))

    def _node(self, centre: int, rows: np.ndarray, apart: np.ndarray | None = None) -> tuple[Node, np.ndarray]:
        apart = self._apart(centre, rows) if apart is None else apart
        return Node(centre, float(apart.max()) + self.slack, rows), apart

    def _split(self, node: Node, apart: np.ndarray) -> list[tuple[Node, np.ndarray]]:
        """Children around centres that lie apart, taking the row farthest from all of them until each row has one within half the radius."""
        nearest, owner, centres = apart.copy(), np.zeros(len(apart), int), [node.centre]
        while len(centres) < _MOST_CHILDREN and (far := int(nearest.argmax())) >= 0 and nearest[far] > node.radius / 2:
            from_new = self._apart(int(node.rows[far]), node.rows)
            from_new[far] = 0
            closer = from_new < nearest
            owner[closer], nearest[closer] = len(centres), from_new[closer]
            centres.append(int(node.rows[far]))
        parts = ((c, owner == i) for i, c in enumerate(centres))
        return [self._node(c, node.rows[own], nearest[own]) for c, own in parts if own.any()]

    def search(
        self, queries: np.ndarray, low: np.ndarray, high: np.ndarray, ids: np.ndarray, fits: Callable[[np.ndarray, np.ndarray], np.ndarray], k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """For each query the ``k`` highest inner products from ``low`` to ``high`` and their ``ids``, smaller ids first among equals.

        ``fits(queries, rows)`` gives a matrix that says which rows count for which queries. Missing places have a
        score of minus infinity.
        """
        scores, found = np.full((len(queries), k), -np.inf), np.full((len(queries), k), _NO_ID)
        reach = (queries**2).sum(axis=1) + self.top
        tie, heap = count(), []

        def push(nodes: list[Node], some: np.ndarray) -> None:
            inner = queries[some] @ self.rows[[n.centre for n in nodes]].T
            apart, radius = np.sqrt(np.maximum(reach[some, None] - 2 * inner, 0)), np.array([n.radius for n in nodes])
            most = (reach[some, None] - np.maximum(apart - radius, 0) ** 2) / 2 + 0.5
            least = (reach[some, None] - (apart + radius) ** 2) / 2 - 0.5
            possible = (most >= low[some, None]) & (least <= high[some, None]) & (most >= scores[some, -1:])
            for i, node in enumerate(nodes):
                if possible[:, i].any():
                    heappush(heap, (-most[possible[:, i], i].max(), next(tie), node, some[possible[:, i]], most[possible[:, i], i]))

        push([self.root], np.arange(len(queries)))
        while heap:
            *_, node, some, most = heappop(heap)
            some = some[most >= scores[some, -1]]
            if not len(some):
                continue
            if node.children:
                push(node.children, some)
                continue
            for start in range(0, len(node.rows), LEAF_ROWS):  # only a leaf of equal rows has more
                rows = node.rows[start : start + LEAF_ROWS]
                inner = queries[some] @ self.rows[rows].T
                wanted = (inner >= low[some, None]) & (inner <= high[some, None]) & (inner >= scores[some, -1:]) & fits(some, rows)
                better = wanted.any(axis=1)
                at, inner, wanted = some[better], inner[better], wanted[better]
                all_scores = np.hstack([scores[at], np.where(wanted, inner, -np.inf)])
                all_ids = np.hstack([found[at], np.where(wanted, ids[rows], _NO_ID)])
                order = np.lexsort((all_ids, -all_scores), axis=-1)[:, :k]
                scores[at], found[at] = np.take_along_axis(all_scores, order, 1), np.take_along_axis(all_ids, order, 1)
        return scores, found


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    return np.stack([np.frombuffer(v) for v in column.to_pylist()])


def _best(points: DataFrame, queries: DataFrame, same_label: bool, k: int) -> DataFrame:
    """For each row of ``queries`` its ``k`` best rows of the same or of other labels: ``anchor_id, positive_id, vec_id, score, rank``.

    ``queries`` has ``anchor_id``, ``positive_id`` (null when positives are sought), ``size``, ``label``, ``vector``, ``low``, ``high``.
    """
    shards = LEAST_SHARDS + points.count() // SHARD_ROWS
    blocks = 1 + queries.count() // BLOCK_QUERIES
    number = lambda column, n: F.pmod(F.xxhash64(column), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    task = ["shard", "block", "size"]
    points = points.withColumn("shard", number("vec_id", shards)).withColumn("block", every(blocks))
    queries = queries.withColumn("block", number("anchor_id", blocks)).withColumn("shard", every(shards))
    schema = pa.schema([(c, pa.int64()) for c in ("anchor_id", "positive_id", "vec_id", "score")])

    def search(points: pa.Table, queries: pa.Table) -> pa.Table:
        if not len(points) or not len(queries):
            return schema.empty_table()
        ids, anchors = points["vec_id"].to_numpy(), queries["anchor_id"].to_numpy()
        # Labels become numbers that can be compared as arrays.
        names = {label: i for i, label in enumerate({*points["label"].to_pylist(), *queries["label"].to_pylist()})}
        labels, wanted = (np.array([names[x] for x in t["label"].to_pylist()]) for t in (points, queries))
        if same_label:
            fits = lambda q, r: (labels[r] == wanted[q, None]) & (ids[r] != anchors[q, None])
        else:
            fits = lambda q, r: labels[r] != wanted[q, None]
        low, high = (queries[c].to_numpy().astype(float) for c in ("low", "high"))
        scores, found = CoverTree(_matrix(points["vector"])).search(_matrix(queries["vector"]), low, high, ids, fits, k)
        query, place = np.nonzero(scores > -np.inf)
        columns = [queries["anchor_id"].take(pa.array(query)), queries["positive_id"].take(pa.array(query)), found[query, place], scores[query, place].astype(np.int64)]
        return pa.table(columns, schema=schema)

    found = points.groupBy(*task).cogroup(queries.groupBy(*task)).applyInArrow(search, "anchor_id bigint, positive_id bigint, vec_id bigint, score bigint")
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, one_in: int = 100) -> DataFrame:
    """Hard negatives of the anchors among ``vectors`` (integer ``vec_id``, ``embedding``, ``label``).

    Anchors are rows whose ``vec_id`` is divisible by ``one_in``. Their positives are the five rows of the same label with
    the highest scores. For each positive the five best rows of other labels follow that score from 80% to 100% of
    the positive's score; there may be fewer. Equal scores go to the smaller ``vec_id``. Returns ``anchor_id``, ``positive_id``,
    ``rank`` (from 1), ``negative_id``, ``positive_score``, ``negative_score``.

    A score is the inner product of components multiplied by 256 and rounded down. It is exact below 2**53. Rows with a
    null ``vec_id`` or label, a null or empty vector, or a null or non-finite component take no part, and vectors of
    different lengths never meet. Of several rows with one ``vec_id`` one counts. Other columns are ignored; an empty table gives no rows.
    """
    numbers = F.col("embedding").cast("array<double>")
    usable = F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & (F.size("embedding") > 0)
    whole = F.transform(numbers, lambda x: F.floor(x * SCALE).cast("double"))
    rows = vectors.where(usable & F.col("vec_id").isNotNull() & F.col("label").isNotNull())
    rows = rows.select(F.col("vec_id").cast("bigint").alias("vec_id"), F.struct("label", whole.alias("numbers")).alias("row"))
    points = rows.groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*")

    def pack(batches):
        for batch in batches:
            packed = pa.array([np.array(v).tobytes() for v in batch.column("numbers").to_pylist()], pa.binary())
            size = batch.column("numbers").value_lengths()
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("label"), size, packed], names=["vec_id", "label", "size", "vector"])

    points = stored(points.mapInArrow(pack, f"vec_id bigint, label {points.schema['label'].dataType.simpleString()}, size int, vector binary"))
    anchors = points.where(F.col("vec_id") % one_in == 0).withColumnRenamed("vec_id", "anchor_id")
    none, limit = F.lit(None).cast("bigint"), F.lit(float("inf"))
    positives = stored(_best(points, anchors.withColumns({"positive_id": none, "low": -limit, "high": limit}), True, POSITIVES))
    # Below zero the window is empty.
    sought = positives.where("score >= 0").select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("high"))
    windows = lookup_join(sought, anchors, "anchor_id").withColumn("low", F.expr(f"(high * {MIN_PERCENT} + 99) div 100"))
    negatives = _best(points, stored(windows), False, NEGATIVES)
    scores = sought.select("anchor_id", "positive_id", F.col("high").alias("positive_score"))
    return negatives.join(scores, ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
