"""The command line runs a job and writes a query's result."""

import pytest

from lakeload import cli
from lakeload.plans import bridge
from tests.conftest import sf_dir
from tests.helpers import multiset


def test_job_over_extracts(spark, lake, capsys):
    code = cli.main(["job", "prospect", "--extracts", sf_dir("sf0.001"), "--root", lake, "--mask", "true", "--run-ts", "2024-01-01T00:00:00+00:00"])
    assert code == 0
    lines = capsys.readouterr().out.strip().splitlines()
    assert [line.split("\t")[0] for line in lines] == ["Prospect.DimProspect", "Prospect.DimProspectDemographic"]
    assert spark.read.parquet(f"{lake}/Prospect/DimProspect").select("IndividualFirstName").distinct().collect()[0][0] == "masked@masked.com"


def test_query_written_to_a_folder(spark, tmp_path):
    out = str(tmp_path / "orphans")
    assert cli.main(["query", "bridge_orphan_links", "--extracts", sf_dir("sf0.001"), "--out", out]) == 0
    assert multiset(spark.read.parquet(out).collect()) == multiset(bridge.bridge_orphan_links(spark, sf_dir("sf0.001")).collect())


def test_missing_password_variable_is_an_error(lake):
    with pytest.raises(SystemExit):
        cli.main(["job", "warehouse", "--root", lake, "--mask", "false", "--jdbc-url", "jdbc:none", "--password-env", "LAKELOAD_TEST_UNSET_VARIABLE"])


def test_unknown_query_is_an_error():
    with pytest.raises(SystemExit):
        cli.find_query("no_such_query")


def test_query_plan_can_be_explained(capsys):
    assert cli.main(["query", "bridge_repeated_links", "--extracts", sf_dir("sf0.001"), "--explain"]) == 0
    assert "HashAggregate" in capsys.readouterr().out


def test_query_needs_an_output_or_explain():
    with pytest.raises(SystemExit):
        cli.main(["query", "bridge_repeated_links", "--extracts", sf_dir("sf0.001")])


def test_mask_switch_takes_only_true_or_false():
    with pytest.raises(SystemExit):
        cli._parser().parse_args(["job", "warehouse", "--root", "lake", "--mask", "True"])


def test_only_listed_queries_are_found():
    with pytest.raises(SystemExit):
        cli.find_query("reduce")
    assert callable(cli.find_query("load_reconciliation"))
