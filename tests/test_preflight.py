"""Schema checks before a load: which named columns exist, and which block."""

from lakeload.plans import nightly, specs as S
from lakeload.plans.loads import preflight
from lakeload.sources.extracts import ParquetExtracts
from tests.conftest import sf_dir
from tests.test_jobs import EditedSource


def test_all_named_columns_present(spark):
    rows = nightly.source_schema_preflight(spark, sf_dir("sf0.001")).collect()
    assert len(rows) == 56
    assert all(r["present"] and not r["blocking"] for r in rows)
    roles = {}
    for r in rows:
        roles[r["role"]] = roles.get(r["role"], 0) + 1
    assert roles == {"keep": 40, "mask": 15, "drop": 1}
    both = {(r["TableName"], r["column_name"]) for r in rows if r["role"] == "keep"} & {
        (r["TableName"], r["column_name"]) for r in rows if r["role"] == "mask"
    }
    assert ("Prospect.DimProspect", "IndividualFirstName") in both


def test_missing_columns_block_unless_dropped(spark):
    def change(df):
        return df.drop("maxrowversion")

    source = EditedSource(sf_dir("sf0.001"), "dim_source", change)
    rows = preflight(spark, source, [S.SOURCE]).collect()
    assert [(r["column_name"], r["role"], r["present"], r["blocking"]) for r in rows] == [("maxrowversion", "drop", False, False)]

    renamed = EditedSource(sf_dir("sf0.001"), "dim_prospect_demographic", lambda df: df.withColumnRenamed("IndividualGender", "Gender"))
    rows = preflight(spark, renamed, [S.PROSPECT_DEMOGRAPHIC]).collect()
    blocking = {(r["column_name"], r["role"]) for r in rows if r["blocking"]}
    assert blocking == {("IndividualGender", "keep"), ("IndividualGender", "mask")}


def test_names_match_without_case(spark):
    source = EditedSource(sf_dir("sf0.001"), "dim_constituent", lambda df: df.withColumnRenamed("C360ConstituentNK", "c360constituentnk"))
    rows = preflight(spark, source, [S.CONSTITUENT]).collect()
    assert all(r["present"] for r in rows)
    assert ParquetExtracts(sf_dir("sf0.001"))
