"""Connected components against a union-find over the same edges."""

import pytest
from lakeload.operators.components import connected_components, group_star_edges
from lakeload.plans import households
from tests.conftest import odd_dir, sf_dir


def union_find(pairs_by_group):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for members in pairs_by_group.values():
        for m in members:
            parent.setdefault(m, m)
        first = None
        for m in members:
            if first is None:
                first = m
            else:
                a, b = find(first), find(m)
                if a != b:
                    parent[max(a, b)] = min(a, b)
    comps = {}
    for n in parent:
        comps.setdefault(find(n), []).append(n)
    out = {}
    for members in comps.values():
        low = min(members)
        for n in members:
            out[n] = (low, len(members))
    return out


def _groups(rows):
    groups = {}
    for node, key in rows:
        if node is not None and key is not None:
            groups.setdefault(key, set()).add(node)
    return groups


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_households_match_union_find(spark, folder):
    path = odd_dir() if folder == "odd" else sf_dir(folder)
    bridge = spark.read.parquet(f"{path}/fact_constituent_address.parquet")
    expected = union_find(_groups(bridge.select("ConstituentSK", "AddressSK").collect()))
    got = {r[0]: (r[1], r[2]) for r in households.shared_address_components(spark, path).collect()}
    assert got == expected


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_email_identities_match_union_find(spark, folder):
    path = odd_dir() if folder == "odd" else sf_dir(folder)
    emails = spark.read.parquet(f"{path}/dim_email_address.parquet").collect()
    rows = []
    for r in emails:
        addr = r["EmailAddressNK"]
        addr = addr.strip().lower() if addr is not None else None
        rows.append((r["ConstituentSK"], addr or None))
    expected = union_find(_groups(rows))
    got = {r[0]: (r[1], r[2]) for r in households.email_identity_components(spark, path).collect()}
    assert got == expected


def test_long_chain_and_isolated_nodes(spark):
    # A path 1-2-...-300 (diameter 300) plus a star and isolated nodes.
    chain = [(i, i + 1) for i in range(1, 300)]
    star = [(1000, j) for j in range(1001, 1050)]
    edges = spark.createDataFrame(chain + star + [(7, 7)], "src bigint, dst bigint")
    nodes = spark.createDataFrame([(n,) for n in (5000, 5001, 1)], "node bigint")
    got = {r["node"]: (r["component"], r["component_size"]) for r in connected_components(edges, nodes).collect()}
    assert all(got[i] == (1, 300) for i in range(1, 301))
    assert all(got[j] == (1000, 50) for j in range(1000, 1050))
    assert got[5000] == (5000, 1) and got[5001] == (5001, 1)


def test_star_edges_are_linear_in_members(spark):
    df = spark.createDataFrame([(i, "hot") for i in range(1, 101)] + [(500, None)], "c bigint, g string")
    edges = group_star_edges(df, "c", "g", buckets=8)
    assert edges.count() == 99
    labels = connected_components(edges).collect()
    assert {r["component"] for r in labels} == {1} and len(labels) == 100
