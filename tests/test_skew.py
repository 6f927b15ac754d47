"""A key holding a third of all rows: results stay whole and the hot key is spread out."""

import pytest
from pyspark.sql import functions as F

from lakeload.operators.components import _large_star, connected_components, group_star_edges
from lakeload.operators.skew import lookup_join
from tests.helpers import multiset


@pytest.fixture()
def skewed(spark):
    # 3000 rows: key 7 holds 1000 of them; key None and a key missing from the lookup are included.
    rows = [(7, i) for i in range(1000)] + [(i % 500, i) for i in range(1000, 2990)] + [(None, 1), (9999, 2)] * 5
    big = spark.createDataFrame(rows, "k bigint, v bigint")
    lookup = spark.createDataFrame([(k, f"name-{k}") for k in range(500)] + [(7, "hot")], "k bigint, name string").dropDuplicates(["k"])
    return big, lookup


@pytest.fixture()
def small_skew_limits(spark):
    """Let a few kilobytes count as a skewed partition, and broadcast nothing."""
    limits = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.2",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for k, v in limits.items():
        spark.conf.set(k, v)
    yield
    for k in limits:
        spark.conf.unset(k)


def final_plan(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("how", ["inner", "left"])
def test_join_equals_plain_join(spark, skewed, how):
    big, lookup = skewed
    got, plain = lookup_join(big, lookup, "k", how), big.join(lookup, "k", how)
    assert multiset(got.select("k", "v", "name").collect()) == multiset(plain.select("k", "v", "name").collect())


def test_null_keys_are_kept_and_spread(spark, small_skew_limits):
    big = spark.createDataFrame([(None, i) for i in range(2000)] + [(1, 0)], "k bigint, v bigint").repartition(4)
    lookup = spark.createDataFrame([(1, "one"), (None, "none")], "k bigint, name string").dropDuplicates(["k"])
    joined = lookup_join(big, lookup, "k", "left")
    assert joined.where("name IS NULL").count() == 2000
    sizes = joined.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
    assert sizes < 1000


def test_hub_node_is_split_and_components_stay_exact(spark, small_skew_limits):
    hub = [(1, i) for i in range(2, 5002)]
    chain = [(i, i + 1) for i in range(10000, 10020)]
    edges = spark.createDataFrame(hub + chain, "src bigint, dst bigint").repartition(8)
    assert "skew=true" in final_plan(_large_star(edges))
    got = {r["node"]: r["component"] for r in connected_components(edges).collect()}
    assert all(got[i] == 1 for i in range(1, 5002)) and all(got[i] == 10000 for i in range(10000, 10021))


def test_hot_group_is_spread_over_buckets_and_components_stay_exact(spark):
    hot = [(i, "placeholder") for i in range(1, 1001)]
    pairs = [(i, f"pair-{i // 2}") for i in range(1001, 3001)]
    members = spark.createDataFrame(hot + pairs, "node bigint, grp string")
    edges = group_star_edges(members, "node", "grp")
    hot_edges = edges.where(F.col("src") <= 1000)
    assert hot_edges.count() == 999
    assert hot_edges.select("dst").distinct().count() > 100
    got = {r["node"]: (r["component"], r["component_size"]) for r in connected_components(edges).collect()}
    assert all(got[i] == (1, 1000) for i in range(1, 1001))
    assert all(got[i] == (2 * (i // 2), 2) for i in range(1002, 3000))
    assert 1001 not in got and 3000 not in got


def test_lookup_join_rejects_other_join_types(spark, skewed):
    big, lookup = skewed
    with pytest.raises(ValueError):
        lookup_join(big, lookup, "k", "outer")
