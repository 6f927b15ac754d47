"""Physical plans: loads stay one narrow stage and never fetch what they do not keep."""

import datetime as dt

import pytest

from lakeload.plans import bridge, specs as S
from lakeload.plans.loads import build_load
from lakeload.sources.extracts import ParquetExtracts
from tests.conftest import sf_dir

RUN_TS = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def _plan(df, capsys):
    df.explain(mode="formatted")
    return capsys.readouterr().out


def _read_schema(plan):
    return [line for line in plan.splitlines() if "ReadSchema" in line]


def test_masked_load_has_no_shuffle_and_prunes_masked_columns(spark, capsys):
    src = ParquetExtracts(sf_dir("sf0.001"))
    df = build_load(src.read(spark, S.DEMOGRAPHIC.source), S.DEMOGRAPHIC, "true", RUN_TS)
    plan = _plan(df, capsys)
    assert "Exchange" not in plan
    schema = " ".join(_read_schema(plan))
    for masked in S.DEMOGRAPHIC_MASKED:
        assert f"{masked}:" not in schema
    assert "ConstituentSK" not in schema and "ETLModifiedDate" not in schema
    assert "IncomeIqPlus:" in schema


def test_fully_masked_load_reads_no_column_but_keeps_rows(spark, capsys):
    src = ParquetExtracts(sf_dir("sf0.001"))
    df = build_load(src.read(spark, S.PROSPECT.source), S.PROSPECT, "true", RUN_TS)
    plan = _plan(df, capsys)
    assert "ReadSchema: struct<>" in plan
    assert df.count() == spark.read.parquet(f"{sf_dir('sf0.001')}/dim_prospect.parquet").count()


def test_dropped_column_is_not_read(spark, capsys):
    src = ParquetExtracts(sf_dir("sf0.001"))
    plan = _plan(build_load(src.read(spark, S.SOURCE.source), S.SOURCE, "false", RUN_TS), capsys)
    assert "maxrowversion" not in " ".join(_read_schema(plan))


def test_bridge_grouping_is_combined_before_the_shuffle(spark, capsys):
    plan = _plan(bridge.bridge_repeated_links(spark, sf_dir("sf0.001")), capsys)
    assert "partial_count" in plan or "partial_sum" in plan


def test_orphan_links_scan_each_table_once(spark):
    plan = bridge.bridge_orphan_links(spark, sf_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 3 and plan.count("Join ") == 2


ANALYTIC_QUERIES = [
    "lakeload.plans.bridge:constituent_preferred_address",
    "lakeload.plans.bridge:bridge_orphan_links",
    "lakeload.plans.bridge:preferred_address_conflicts",
    "lakeload.plans.bridge:constituents_per_country",
    "lakeload.plans.bridge:top_constituent_cities",
    "lakeload.plans.bridge:addresses_per_constituent",
    "lakeload.plans.bridge:bridge_repeated_links",
    "lakeload.plans.bridge:constituents_without_address",
    "lakeload.plans.bridge:busiest_constituents",
    "lakeload.plans.bridge:bridge_link_status_profile",
    "lakeload.plans.households:shared_address_components",
    "lakeload.plans.households:email_identity_components",
    "lakeload.plans.households:household_mailing_list",
    "lakeload.plans.addresses:duplicate_addresses",
    "lakeload.plans.addresses:country_code_description_pairs",
    "lakeload.plans.addresses:postal_code_shape_profile",
    "lakeload.plans.emails:email_shared_addresses",
    "lakeload.plans.emails:email_domain_profile",
    "lakeload.plans.emails:email_segment_status_counts",
    "lakeload.plans.emails:email_hygiene_profile",
    "lakeload.plans.constituents:constituent_natural_key_check",
    "lakeload.plans.constituents:demographic_coverage",
    "lakeload.plans.constituents:records_per_source_system",
    "lakeload.plans.constituents:constituent_360_summary",
    "lakeload.plans.prospects:prospect_demographic_repeats",
    "lakeload.plans.prospects:prospect_email_links",
    "lakeload.plans.prospects:prospect_duplicate_names",
    "lakeload.plans.prospects:prospect_gender_age_profile",
    "lakeload.plans.matching:prospect_constituent_match",
    "lakeload.plans.profiling:source_column_profile",
    "lakeload.plans.profiling:approx_column_cardinality",
    "lakeload.plans.profiling:demographic_quantiles",
    "lakeload.plans.profiling:demographic_value_frequencies",
    "lakeload.plans.profiling:source_modified_dates",
    "lakeload.plans.mask_audits:masked_snapshot_pii_scan",
]

# Operators that mean a cross join or rows evaluated in Python.
FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas")


@pytest.mark.parametrize("target", ANALYTIC_QUERIES)
def test_no_cross_join_and_no_python_in_plan(spark, capsys, target):
    import importlib

    module, name = target.split(":")
    df = getattr(importlib.import_module(module), name)(spark, sf_dir("sf0.001"))
    capsys.readouterr()
    plan = _plan(df, capsys)
    assert not [op for op in FORBIDDEN if op in plan], plan
