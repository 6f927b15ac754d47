"""Key-range split scans: any bounds and piece count give exactly the plain scan."""

import pytest

from lakeload.plans import nightly as N
from lakeload.sources.base import SourceTable, SplitSpec
from lakeload.sources.extracts import ParquetExtracts
from tests.conftest import odd_dir, sf_dir
from tests.helpers import multiset


@pytest.mark.parametrize(
    "lower, upper, pieces",
    [(None, None, 8), (0, 10, 3), (10**12, 10**12 + 5, 4), (5, 5, 2), (-100, -50, 5), (0, 0, 1), (1, 3, 16), (10, 1, 4)],
)
def test_split_equals_plain_scan(spark, lower, upper, pieces):
    folder = odd_dir()
    split = N.split_table_scan(spark, folder, lower=lower, upper=upper, pieces=pieces)
    plain = spark.read.parquet(f"{folder}/fact_constituent_address.parquet")
    assert split.columns == plain.columns
    assert multiset(split.collect()) == multiset(plain.collect())
    if lower is not None:
        assert split.rdd.getNumPartitions() >= pieces


def test_nulls_and_out_of_range_keys_are_kept(spark, tmp_path):
    rows = [(None, "a"), (-5, "b"), (0, "c"), (7, "d"), (100, "e"), (100, "e")]
    spark.createDataFrame(rows, "k bigint, v string").coalesce(1).write.parquet(str(tmp_path / "t.parquet"))
    source = ParquetExtracts(str(tmp_path))
    got = source.read(spark, SourceTable("dbo.T", "t"), SplitSpec("k", 0, 10, 4)).collect()
    assert multiset(got) == multiset(rows)


def test_predicates_cover_each_value_once():
    split = SplitSpec("k", 0, 100, 7)
    cuts = split.boundaries()
    assert cuts == sorted(set(cuts)) and len(cuts) == 6 and len(split.predicates()) == 7
    narrow = SplitSpec("k", 1, 3, 16)
    assert len(narrow.predicates()) == 16 and len(set(narrow.boundaries())) == 15


def test_split_needs_a_piece():
    with pytest.raises(ValueError):
        SplitSpec("k", 0, 1, 0)


def test_default_split_uses_column_bounds(spark):
    df = N.split_table_scan(spark, sf_dir("sf0.001"), pieces=4)
    assert df.count() == spark.read.parquet(f"{sf_dir('sf0.001')}/fact_constituent_address.parquet").count()


def test_extracts_in_folders_without_suffix(spark, tmp_path):
    spark.createDataFrame([(1, "a"), (2, "b")], "k bigint, v string").write.parquet(str(tmp_path / "t"))
    source = ParquetExtracts(str(tmp_path), suffix="")
    assert sorted(source.read(spark, SourceTable("dbo.T", "t")).collect()) == [(1, "a"), (2, "b")]


def test_reversed_bounds_split_like_ordered_ones():
    assert SplitSpec("k", 10, 1, 3).boundaries() == SplitSpec("k", 1, 10, 3).boundaries() == [4, 7]
