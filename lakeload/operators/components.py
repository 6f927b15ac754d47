"""Connected components of a large graph, as a chain of DataFrame joins and aggregates.

The algorithm alternates the *large-star* and *small-star* steps of Kiveris,
Lattanzi, Mirrokni, Rastogi and Vassilvitskii, "Connected Components in
MapReduce and Beyond" (SoCC 2014). Each step is one aggregation (the smallest
neighbour of every node) and one join, and the pair of steps converges in
O(log^2 n) rounds to a forest of stars whose centres are the smallest node ids of
their components. No step gathers a node's neighbourhood in one task: the
minimum is a map-side combined aggregate, and a hub node's edges can be split over
several tasks of the join (:func:`lakeload.operators.skew.lookup_join`).

Every round is checkpointed to the session's checkpoint folder, which cuts the
lineage and lets a lost executor's work be recovered from written files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeload.operators.skew import SALT_BUCKETS, lookup_join, salt

SRC, DST = "src", "dst"


def group_star_edges(df: DataFrame, node: str, group: str, buckets: int = SALT_BUCKETS) -> DataFrame:
    """Connect the members of each group with as many edges as members, never all pairs.

    A group is split into salt buckets by a hash of the member; every member is
    linked to its bucket's smallest member, and every bucket centre to the group's
    smallest member. The groups stay connected exactly as in the pairwise graph,
    and a group holding a third of all rows is spread over ``buckets`` tasks: the
    join on (group, bucket) has no hot key, and the second join sees at most
    ``buckets`` rows per group. Rows with a null node or group are ignored.
    """
    members = (
        df.select(F.col(node).alias(SRC), F.col(group).alias("_g"))
        .where(F.col(SRC).isNotNull() & F.col("_g").isNotNull())
        .distinct()
        .withColumn("_b", salt(SRC, buckets))
    )
    bucket_centres = members.groupBy("_g", "_b").agg(F.min(SRC).alias("_c"))
    to_bucket = members.join(bucket_centres, ["_g", "_b"]).select(SRC, F.col("_c").alias(DST))
    group_centres = bucket_centres.groupBy("_g").agg(F.min("_c").alias("_m"))
    to_group = bucket_centres.join(group_centres, "_g").select(F.col("_c").alias(SRC), F.col("_m").alias(DST))
    return to_bucket.unionAll(to_group).where(F.col(SRC) != F.col(DST))


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select(F.col(SRC).alias("u"), F.col(DST).alias("v")).unionAll(
        edges.select(F.col(DST).alias("u"), F.col(SRC).alias("v"))
    )
    smallest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    # Repeated edges are removed by the small-star step that always follows.
    return lookup_join(both.where(F.col("v") > F.col("u")), smallest, "u").select(
        F.col("v").alias(SRC), F.col("m").alias(DST)
    )


def _small_star(edges: DataFrame) -> DataFrame:
    down = edges.select(
        F.greatest(SRC, DST).alias("u"), F.least(SRC, DST).alias("v")
    )
    smallest = down.groupBy("u").agg(F.min("v").alias("m"))
    moved = lookup_join(down, smallest, "u").select(F.col("v").alias(SRC), F.col("m").alias(DST))
    own = smallest.select(F.col("u").alias(SRC), F.col("m").alias(DST))
    return moved.unionAll(own).where(F.col(SRC) != F.col(DST)).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Whether every node has at most one parent and no parent has a parent.

    One aggregation over both ends of every edge answers both questions.
    """
    ends = edges.select(F.col(SRC).alias("n"), F.lit(1).alias("up"), F.lit(0).alias("down")).unionAll(
        edges.select(F.col(DST).alias("n"), F.lit(0).alias("up"), F.lit(1).alias("down"))
    )
    per_node = ends.groupBy("n").agg(F.sum("up").alias("parents"), F.max("down").alias("is_parent"))
    broken = (F.col("parents") > 1) | ((F.col("parents") >= 1) & (F.col("is_parent") == 1))
    return per_node.where(broken).isEmpty()


def _star_forest(edges: DataFrame) -> DataFrame:
    """Rewrite the edges into a forest of stars centred on each component's smallest node."""
    e = (
        edges.select(F.greatest(SRC, DST).alias(SRC), F.least(SRC, DST).alias(DST))
        .where(F.col(SRC) != F.col(DST))
        .distinct()
        .checkpoint()
    )
    # Both steps keep the components and strictly shrink what is left to do, so the loop ends.
    while not _is_star_forest(e):
        e = _small_star(_large_star(e)).checkpoint()
    return e


def connected_components(edges: DataFrame, nodes: DataFrame | None = None) -> DataFrame:
    """Label each node with the smallest node id of its component and the component's size.

    ``edges`` has columns ``src`` and ``dst`` (undirected, any orientation,
    repeats and self-loops allowed); ``nodes`` has one column ``node`` and adds
    nodes without edges, which become components of their own. Returns
    ``(node, component, component_size)``. Needs a checkpoint folder on the session.
    """
    stars = _star_forest(edges)
    # In a star forest every edge runs from a member to its centre, so a centre's
    # component holds the centre and its in-degree's worth of members.
    sizes = stars.groupBy(F.col(DST).alias("component")).agg((F.count(F.lit(1)) + 1).alias("component_size"))
    members = lookup_join(stars.select(F.col(SRC).alias("node"), F.col(DST).alias("component")), sizes, "component")
    centres = sizes.select(F.col("component").alias("node"), "component", "component_size")
    labelled = members.select("node", "component", "component_size").unionAll(centres)
    if nodes is not None:
        alone = (
            nodes.select("node")
            .where(F.col("node").isNotNull())
            .distinct()
            .join(labelled.select("node"), "node", "left_anti")
            .select("node", F.col("node").alias("component"), F.lit(1).cast("bigint").alias("component_size"))
        )
        labelled = labelled.unionAll(alone)
    return labelled
