"""Near-duplicate documents by word shingles, found with an LSH forest of MinHash signatures.

Every document's set of five-word shingles gets several MinHash signatures. Each
signature defines one sorted order (one tree of the forest), in which similar
documents tend to be neighbours with a long common prefix. Runs of neighbours that
share a prefix form a *region*. The depth of the prefix adapts to the region: two
hashes where documents are sparse, three where they are dense. What is still large
at that depth is cut into blocks, so that no task holds a whole region. Each block is compared
with itself and with a few representatives of the region, which links most copies of a template.
Only documents that are then still outside the region's largest component are compared with all
of its blocks. No candidate is dropped, and the work grows in proportion to the number of copies.

There are enough trees for the greater depth: of pairs that share exactly 75%, expected misses are
0.005% at a depth of two hashes with 12 trees and at three with 18; the 19 trees used here miss
0.003% in dense regions and under 0.0001% in sparse ones.

Candidates are confirmed on the full shingle sets. A group of similar documents
yields at most one link per member and block, which is enough for its component.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeload.llm.common import probably_in, smallest_reachable, stored, table
from lakeload.llm.shingles import shingle_sets
from lakeload.operators.components import connected_components
from lakeload.operators.skew import lookup_join

MIN_PERCENT_SHARED = 75
TREES = 19
HASHES_PER_TREE = 3
BYTES_PER_HASH = 4
SPARSE_DEPTH, DENSE_DEPTH = 2, 3
DENSE_REGION = 1024
# A block of a dense region holds about this many shingles, with 512 added for each document.
BLOCK_WEIGHT = 1 << 19
# About this many documents of a region of several blocks are compared with all of them first.
REPRESENTATIVES = 8
GROUP = ["region", "block", "visitors"]
_COLUMNS_AT_ONCE = 4096
_rng = np.random.default_rng(20)
_FACTORS = _rng.integers(0, 1 << 32, (TREES * HASHES_PER_TREE, 1), np.uint32) | np.uint32(1)
_OFFSETS = _rng.integers(0, 1 << 32, (TREES * HASHES_PER_TREE, 1), np.uint32)

SIGNATURE_SCHEMA = "doc_id bigint, n_shingles bigint, set_sum bigint, set_xor bigint, signature binary"


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, sums, xors, signatures = [], [], [], []
        for shingles in shingle_sets(batch.column("text").to_pylist()):
            sizes.append(len(shingles))
            sums.append(shingles.sum(dtype=np.uint64))
            xors.append(np.bitwise_xor.reduce(shingles * np.uint64(0xD6E8FEB86659FD93)) if len(shingles) else 0)
            hashes = (shingles >> np.uint64(32)).astype(np.uint32)
            lowest = (hashes * _FACTORS + _OFFSETS).min(axis=1) if len(shingles) else np.empty(0, np.uint32)
            signatures.append(lowest.astype(">u4").tobytes())
        sums, xors = (pa.array(np.array(x, np.uint64).view(np.int64)) for x in (sums, xors))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id").cast(pa.int64()), pa.array(sizes, pa.int64()), sums, xors, pa.array(signatures, pa.binary())],
            names=["doc_id", "n_shingles", "set_sum", "set_xor", "signature"],
        )


def _regions(sets: DataFrame) -> DataFrame:
    """Members of all regions: ``(node, weight, region, region_size, blocks, block)``.

    Regions are named by hashes; should two share a name by chance, more documents are compared, never fewer.
    """
    width = HASHES_PER_TREE * BYTES_PER_HASH

    def prefix(tree: int, depth: int) -> Column:
        return F.xxhash64(F.lit(tree), F.substring("signature", tree * width + 1, depth * BYTES_PER_HASH))

    trees = [F.struct(prefix(t, SPARSE_DEPTH).alias("sparse"), prefix(t, DENSE_DEPTH).alias("dense")) for t in range(TREES)]
    rows = sets.select("node", (F.col("n_shingles") + 512).alias("weight"), F.explode(F.array(*trees)).alias("t")).select("node", "weight", "t.*")
    near = rows.groupBy("sparse").agg(F.count(F.lit(1)).alias("near")).where("near > 1")
    adaptive = F.when(F.col("near") <= DENSE_REGION, F.col("sparse")).otherwise(F.col("dense"))
    rows = stored(lookup_join(rows, near, "sparse").select("node", "weight", adaptive.alias("prefix")))
    members = F.bit_xor(F.xxhash64("node"))
    wholes = rows.groupBy("prefix").agg(
        F.count(F.lit(1)).alias("region_size"), members.alias("members"), F.ceil(F.sum("weight") / BLOCK_WEIGHT).alias("blocks")
    )
    rows = lookup_join(rows, wholes.where("region_size > 1"), "prefix")
    # Orders that bring the same documents together are compared once.
    region = F.xxhash64("members", "region_size").alias("region")
    block = F.pmod(F.xxhash64("node"), "blocks").alias("block")
    return rows.select("node", "weight", region, "region_size", "blocks", block).distinct()


def _numbers_below(n: str) -> Column:
    return F.sequence(F.lit(0).cast("bigint"), F.col(n) - 1)


def within_blocks(regions: DataFrame) -> DataFrame:
    """First comparison: each block with itself and with a few representatives of its region.

    Returns ``(node, region, block, visitors)``, one row per document and group that it is compared in.
    """
    represents = (F.col("blocks") > 1) & (F.pmod(F.xxhash64("node", F.lit("representative")), "region_size") < REPRESENTATIVES)
    blocks = F.when(represents, _numbers_below("blocks")).otherwise(F.array("block"))
    return regions.select("node", "region", F.explode(blocks).alias("block"), F.lit(-1).cast("bigint").alias("visitors"))


def across_blocks(regions: DataFrame, labels: DataFrame) -> DataFrame:
    """Second comparison, for regions of several blocks, given the components (``node``, ``component``) found so far.

    Most members of a dense region are in one component by now and need no comparison with each other.
    All others visit every block. Returns rows like :func:`within_blocks`.
    """
    large = regions.where("blocks > 1").join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))
    weights = large.groupBy("region", "component").agg(F.sum("weight").alias("weight"))
    main = weights.groupBy("region").agg(F.max_by("component", F.struct("weight", "component")).alias("main"))
    large = lookup_join(large, main, "region").withColumn("visits", F.col("component") != F.col("main"))
    visiting = large.where("visits").groupBy("region").agg(F.ceil(F.sum("weight") / BLOCK_WEIGHT).alias("parts"))
    large = lookup_join(large, visiting, "region")
    hosts = large.select("node", "region", "block", F.explode(_numbers_below("parts")).alias("visitors"))
    part = F.pmod(F.xxhash64("node"), "parts").alias("visitors")
    visitors = large.where("visits").select("node", "region", F.explode(_numbers_below("blocks")).alias("block"), part)
    return hosts.unionByName(visitors).distinct()


def similar_sets(sets: list[np.ndarray]) -> np.ndarray:
    """For each set the smallest index of its component, linking sets that share enough of their union.

    All intersections are counted exactly, as products of membership matrices.
    """
    n, sizes = len(sets), np.array([len(s) for s in sets])
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row, shared = np.repeat(np.arange(n), sizes), count > 1
    row, column = row[shared[column]], (np.cumsum(shared) - 1)[column[shared[column]]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    both = np.zeros((n, n), np.float64)
    for start in range(0, int(shared.sum()), _COLUMNS_AT_ONCE):
        a, b = np.searchsorted(column, [start, start + _COLUMNS_AT_ONCE])
        member = np.zeros((n, min(_COLUMNS_AT_ONCE, int(shared.sum()) - start)), np.float32)
        member[row[a:b], column[a:b] - start] = 1
        both += member @ member.T
    linked = (100 * both >= MIN_PERCENT_SHARED * (sizes[:, None] + sizes - both)) & (both > 0)
    return smallest_reachable(linked)


def _link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the documents of each group; rows of a group follow one another."""
    group, nodes, sets = None, [], []

    def links() -> pa.RecordBatch:
        label = similar_sets(sets) if len(nodes) > 1 else np.zeros(len(nodes), int)
        pairs = [(nodes[i], nodes[j]) for i, j in enumerate(label) if nodes[i] != nodes[j]]
        return pa.RecordBatch.from_pylist([{"src": a, "dst": b} for a, b in pairs], pa.schema([("src", pa.int64()), ("dst", pa.int64())]))

    for batch in batches:
        keys = zip(*(batch.column(c).to_pylist() for c in GROUP), strict=True)
        rows = zip(keys, batch.column("node").to_pylist(), shingle_sets(batch.column("text").to_pylist()), strict=True)
        for key, node, shingles in rows:
            if key != group:
                if len(nodes) > 1:
                    yield links()
                group, nodes, sets = key, [], []
            nodes.append(node)
            sets.append(shingles)
    if len(nodes) > 1:
        yield links()


def _links(groups: DataFrame, texts: DataFrame) -> DataFrame:
    """Compare the full shingle sets of the documents that meet in each group."""
    together = groups.join(probably_in(texts, "node", groups), "node").repartition(*GROUP).sortWithinPartitions(*GROUP)
    return together.select(*GROUP, "node", "text").mapInArrow(_link, "src bigint, dst bigint")


def _components(links: DataFrame) -> DataFrame:
    return connected_components(links.where("src != dst")).select("node", "component")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Components of documents that share at least 75% of the union of their shingle sets.

    ``docs`` has an integer ``doc_id`` and ``text``; other columns are ignored. Returns one
    row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest
    ``doc_id`` reachable through links, itself included) and ``kept``
    (``doc_id = component_id``).

    A text of one to four words is one shingle; a text without words, or a null one, has
    none and links with nothing. Rows with the same ``doc_id`` are one document,
    linked by any of their texts. A null ``doc_id`` links with nothing: its component is
    null and it is kept. An empty table gives no rows.
    """
    signed = stored(docs.select("doc_id", "text").mapInArrow(_sign, SIGNATURE_SCHEMA))
    known = signed.where("n_shingles > 0 AND doc_id IS NOT NULL")
    same_set = ["n_shingles", "set_sum", "set_xor"]
    sets = stored(known.groupBy(*same_set).agg(F.min("doc_id").alias("node"), F.first("signature").alias("signature")))
    copies = lookup_join(
        known.select("doc_id", F.struct(*same_set).alias("same")), sets.select("node", F.struct(*same_set).alias("same")), "same"
    ).select(F.col("doc_id").alias("src"), F.col("node").alias("dst"))

    regions = stored(_regions(sets))
    texts = docs.select(F.col("doc_id").cast("bigint").alias("node"), "text").where("doc_id IS NOT NULL")
    labels = _components(copies.unionByName(_links(within_blocks(regions), texts)))
    apart = stored(across_blocks(regions, labels))
    if not apart.isEmpty():
        known = labels.select(F.col("node").alias("src"), F.col("component").alias("dst"))
        labels = _components(known.unionByName(_links(apart, texts)))

    component = F.coalesce("component", "doc_id")
    return signed.select("doc_id", "n_shingles").join(labels.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept")
    )


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each component of :func:`near_duplicates`, all columns kept.

    Documents without a ``doc_id`` stay; of rows that share the surviving ``doc_id`` one stays.
    """
    kept = near_duplicates(docs).where("kept").select("doc_id")
    rows = docs.select(F.struct("*").alias("doc"), "doc_id")
    once = Window.partitionBy("doc_id").orderBy("doc_id")
    with_id = rows.join(kept.distinct(), "doc_id", "left_semi").withColumn("copy", F.row_number().over(once)).where("copy = 1")
    return with_id.select("doc.*").unionAll(rows.where("doc_id IS NULL").select("doc.*"))


def document_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate components of the ``documents``."""
    return near_duplicates(table(spark, source_dir, "documents"))
