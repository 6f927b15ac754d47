"""The territory lookup: strict CSV parsing and a publish that never leaves a partial table."""

import csv
import os

import pytest

from lakeload.plans import nightly as N
from lakeload.sources.lookup import LookupFormatError, parse_csv_lines, read_csv_lookup
from tests.conftest import sf_dir

SCHEMA = N.TERRITORY_SCHEMA


def _lines(spark, texts):
    return spark.createDataFrame([(i + 1, t) for i, t in enumerate(texts)], "line_no bigint, line string")


def test_territory_matches_python_csv_reader(spark, lake):
    folder = sf_dir("sf0.01")
    out = N.territory_lookup_load(spark, folder, root=lake)
    lines = [r["line"] for r in spark.read.parquet(f"{folder}/territory_csv.parquet").orderBy("line_no").collect()]
    body = [row for row in csv.reader(lines[1:]) if row]
    expected = sorted((int(a), b, c) for a, b, c in body)
    assert sorted(tuple(r) for r in out.collect()) == expected
    assert [f.dataType.simpleString() for f in out.schema.fields] == ["int", "string", "string"]
    assert os.path.isdir(f"{lake}/DATADB/territory")


def test_territory_matches_expected_sql(spark, lake):
    from tests.helpers import assert_same_rows, duck

    folder = sf_dir("sf0.001")
    assert_same_rows(N.territory_lookup_load(spark, folder, root=lake), duck(folder), N.TERRITORY_LOOKUP_LOAD_SQL)


def test_quotes_commas_blanks_and_repeats(spark):
    texts = [
        "TerritoryID,TerritoryCode,TerritoryLabel",
        '5,T005,"Miqui, Serrano Union"',
        '17,T017,"Miqui ""North"" Region"',
        "12,t012,Pelanor   ",
        "12,t012,Pelanor   ",
        "",
    ]
    rows = sorted(tuple(r) for r in parse_csv_lines(_lines(spark, texts), SCHEMA).collect())
    assert rows == [
        (5, "T005", "Miqui, Serrano Union"),
        (12, "t012", "Pelanor   "),
        (12, "t012", "Pelanor   "),
        (17, "T017", 'Miqui "North" Region'),
    ]


def test_empty_text_field_stays_empty(spark):
    rows = parse_csv_lines(_lines(spark, ["TerritoryID,TerritoryCode,TerritoryLabel", "3,T003,", '4,"",x']), SCHEMA).collect()
    assert sorted(tuple(r) for r in rows) == [(3, "T003", ""), (4, "", "x")]


@pytest.mark.parametrize("bad", ["x1,T001,Label", "1,T001", "1,T001,Label,extra", ",T001,Label"])
def test_malformed_line_fails_and_keeps_previous_snapshot(spark, lake, bad):
    good = _lines(spark, ["TerritoryID,TerritoryCode,TerritoryLabel", "1,T001,One"])
    N.publish_lookup(spark, parse_csv_lines(good, SCHEMA), lake, "DATADB", "territory")
    broken = _lines(spark, ["TerritoryID,TerritoryCode,TerritoryLabel", "2,T002,Two", bad])
    with pytest.raises(Exception):
        N.publish_lookup(spark, parse_csv_lines(broken, SCHEMA), lake, "DATADB", "territory")
    assert [tuple(r) for r in spark.read.parquet(f"{lake}/DATADB/territory").collect()] == [(1, "T001", "One")]


def test_wrong_header_is_rejected(spark):
    lines = _lines(spark, ["ID,Code,Label", "1,T001,One"])
    with pytest.raises(LookupFormatError):
        parse_csv_lines(lines, SCHEMA)


def test_csv_file_read_with_header_check(spark, tmp_path):
    path = tmp_path / "territory.csv"
    path.write_text('TerritoryID,TerritoryCode,TerritoryLabel\n1,T001,"A, B"\n2,T002,"Say ""hi"""\n', encoding="utf-8")
    rows = sorted(tuple(r) for r in read_csv_lookup(spark, str(path), SCHEMA).collect())
    assert rows == [(1, "T001", "A, B"), (2, "T002", 'Say "hi"')]


def test_csv_file_with_wrong_header_fails(spark, tmp_path):
    path = tmp_path / "bad.csv"
    path.write_text("ID,Code,Label\n1,T001,One\n", encoding="utf-8")
    with pytest.raises(Exception):
        read_csv_lookup(spark, str(path), SCHEMA).collect()


def test_line_of_blanks_fails(spark):
    with pytest.raises(Exception, match="blank line"):
        parse_csv_lines(_lines(spark, ["TerritoryID,TerritoryCode,TerritoryLabel", "   "]), SCHEMA).collect()
