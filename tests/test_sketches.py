"""Sketch-based queries checked against exact answers."""

import pytest

from lakeload.plans import profiling
from tests.conftest import odd_dir, sf_dir
from tests.helpers import duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_cardinality_within_five_percent(spark, folder):
    path = odd_dir() if folder == "odd" else sf_dir(folder)
    exact = {(t, c): (n, d) for t, c, n, _, d in duck(path).execute(profiling.SOURCE_COLUMN_PROFILE_SQL).fetchall()}
    got = {(r["table_name"], r["column_name"]): (r["row_count"], r["approx_distinct"]) for r in profiling.approx_column_cardinality(spark, path).collect()}
    assert set(got) == set(exact)
    for key, (rows, approx) in got.items():
        n, d = exact[key]
        assert rows == n
        if d == 0:
            assert approx == 0
        else:
            assert abs(approx - d) <= 0.05 * d, (key, approx, d)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quartiles_respect_rank_bound(spark, folder):
    path = odd_dir() if folder == "odd" else sf_dir(folder)
    demo = spark.read.parquet(f"{path}/dim_constituent_demographic.parquet")
    rows = profiling.demographic_quantiles(spark, path).collect()
    assert len(rows) == 9
    for r in rows:
        values = sorted(float(v[0]) for v in demo.select(r["column_name"]).dropna().collect())
        n = len(values)
        assert r["value_count"] == n
        assert r["value"] in set(values)
        at_most = sum(1 for v in values if v <= r["value"])
        below = sum(1 for v in values if v < r["value"])
        assert at_most >= (r["q"] - 0.01) * n
        assert below <= (r["q"] + 0.01) * n
