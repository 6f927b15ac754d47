"""Refreshing, repairing, auditing and erasing from a lake, worked out by hand on small made-up tables."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from lakeload.operators.sink import read_snapshot, snapshot_exists, write_snapshot
from lakeload.plans import specs as S
from lakeload.plans import tables as T
from lakeload.plans.erasure import erased_constituents, without_people
from lakeload.plans.guarded import guarded_refresh
from lakeload.plans.history import update_address_history
from lakeload.plans.incremental import refresh_emails
from lakeload.plans.lake_audit import audit_masks
from lakeload.plans.loads import load_table, read_table_snapshot
from lakeload.plans.reidentification import pair_uniqueness
from lakeload.plans.repair import orphan_rows, repaired_links
from lakeload.sources import FrameSource

EMAIL_SCHEMA = "EmailAddressSK bigint, EmailAddressNK string, ProspectID bigint, CEREmailID string, ConstituentSK bigint, maxrowversion binary"


def _emails(spark, rows):
    return spark.createDataFrame([(k, nk, None, None, None, v) for k, nk, v in rows], EMAIL_SCHEMA)


def _snapshot(spark, lake):
    return {r["EmailAddressSK"]: (r["EmailAddressNK"], r["JobRunDate"].year) for r in read_table_snapshot(spark, lake, S.EMAIL).collect()}


def test_refresh_reports_changes_and_keeps_the_date_of_unchanged_rows(spark, lake):
    first = _emails(spark, [(1, "a@x.org", b"1"), (2, "b@x.org", b"1"), (3, "c@x.org", None), (4, "d@x.org", b"1")])
    assert {tuple(r) for r in refresh_emails(spark, first, lake, run_ts="2020-05-05").collect()} == {(i, "inserted") for i in (1, 2, 3, 4)}
    tonight = _emails(spark, [(1, "a@x.org", b"1"), (2, "new@x.org", b"2"), (3, "c@x.org", b"1"), (5, "e@x.org", b"1")])
    changed = refresh_emails(spark, tonight, lake, run_ts="2021-05-05")
    assert {tuple(r) for r in changed.collect()} == {(2, "updated"), (3, "updated"), (4, "deleted"), (5, "inserted")}
    expected = {1: ("a@x.org", 2020), 2: ("new@x.org", 2021), 3: ("c@x.org", 2021), 5: ("e@x.org", 2021)}
    assert _snapshot(spark, lake) == expected
    assert refresh_emails(spark, tonight, lake, run_ts="2022-05-05").count() == 0
    assert _snapshot(spark, lake) == expected
    assert os.listdir(f"{lake}/DATADB") == ["DimEmailAddress"]


def test_failed_write_keeps_the_old_snapshot(spark, lake):
    write_snapshot(spark.range(5), lake, "DATADB", "t")
    broken = spark.range(5).select(F.when(F.col("id") == 3, F.raise_error(F.lit("broken row"))).otherwise(F.col("id")).cast("bigint").alias("id"))
    with pytest.raises(Exception, match="broken row"):
        write_snapshot(broken, lake, "DATADB", "t", staged=True)
    assert read_snapshot(spark, lake, "DATADB", "t").count() == 5
    # A staged write may read what it replaces.
    write_snapshot(read_snapshot(spark, lake, "DATADB", "t").where("id > 2"), lake, "DATADB", "t", staged=True)
    assert sorted(r["id"] for r in read_snapshot(spark, lake, "DATADB", "t").collect()) == [3, 4]
    assert snapshot_exists(spark, lake, "DATADB", "t") and not snapshot_exists(spark, lake, "DATADB", "other")


def test_lake_audit_tells_the_states_apart(spark, lake):
    names = lambda rows: spark.createDataFrame(rows, "ProspectSK bigint, IndividualFirstName string, IndividualLastName string")
    audit = lambda: {r["TableName"]: (*tuple(r)[1:5], r["last_run"] is None) for r in audit_masks(spark, lake).collect()}
    load = lambda rows, mask: load_table(spark, FrameSource({T.PROSPECTS: names(rows)}), S.PROSPECT, lake, mask, "2020-01-01")
    missing = (0, 0, 0, "missing", True)
    assert audit() == {spec.table_name: missing for spec in S.MASKABLE_TABLES}
    load([], "false")
    assert audit()["Prospect.DimProspect"] == (0, 0, 0, "empty", True)
    load([(1, "Ann", None), (2, None, "Lee")], "false")
    assert audit()["Prospect.DimProspect"] == (2, 0, 4, "clear", False)
    load([(1, "Ann", None), (2, None, "Lee")], "true")
    assert audit()["Prospect.DimProspect"] == (2, 4, 0, "masked", False)
    # One leaked value; text that only resembles the token is clear.
    load([(1, "masked@masked.com", "masked@masked.com"), (2, "masked@masked.com", "Masked@masked.com")], "false")
    assert audit()["Prospect.DimProspect"] == (2, 3, 1, "mixed", False)


def test_repaired_bridge_accounts_for_every_row(spark):
    constituents = spark.createDataFrame([(1, "k"), (2, "k"), (3, "k"), (4, ""), (5, ""), (6, None)], "ConstituentSK bigint, C360ConstituentNK string")
    places = [(10, " Elm 1", "Ulm", "1", None), (11, "ELM 1 ", "ulm", "1", " "), (12, "Elm 1", "Ulm", None, None), (13, "Elm 1", "Ulm", None, None), (14, "Oak", "Ulm", "1", "DE")]
    addresses = spark.createDataFrame(places, "AddressSK bigint, StreetLine string, CityName string, PostalCode string, CountryCode string")
    rows = [(2, 11, None), (3, 10, True), (3, 11, False), (3, 14, True), (1, 10, False), (1, 10, False), (5, 13, None), (4, 12, True)]
    orphans = [(9, 10, True), (9, 10, True), (2, None, None), (2, 99, False)]
    bridge = spark.createDataFrame(rows + orphans, "ConstituentSK bigint, AddressSK bigint, ConstituentAddressPreferredIndicator boolean")
    got = {tuple(r) for r in repaired_links(bridge, constituents, addresses).collect()}
    assert got == {(2, 10, True, 3), (2, 14, False, 1), (1, 10, False, 2), (5, 13, False, 1), (4, 12, True, 1)}
    assert sorted(map(str, orphan_rows(bridge, constituents, addresses).collect())) == sorted(map(str, bridge.collect()[len(rows) :]))
    assert sum(r[3] for r in got) + len(orphans) == bridge.count()


def test_erasure_reaches_every_table(spark):
    frame = spark.createDataFrame
    tables = {
        T.CONSTITUENTS: frame([(1, "k"), (2, "k"), (3, "k"), (4, None), (5, None)], "ConstituentSK bigint, C360ConstituentNK string"),
        T.DEMOGRAPHICS: frame([(2,), (4,)], "ConstituentSK bigint"),
        T.BRIDGE: frame([(2, 10), (3, 11), (4, 11), (3, 12), (1, 13), (3, None)], "ConstituentSK bigint, AddressSK bigint"),
        T.EMAILS: frame([(2, 100), (3, None), (4, 101), (None, 102)], "ConstituentSK bigint, ProspectID bigint"),
        T.PROSPECTS: frame([(100,), (101,), (102,)], "ProspectSK bigint"),
        T.PROSPECT_DEMOGRAPHICS: frame([(100,), (100,), (103,)], "ProspectSK bigint"),
        T.ADDRESSES: frame([(10,), (11,), (12,), (13,), (14,)], "AddressSK bigint"),
    }
    requests = frame([(2,), (1,), (None,)], "ConstituentSK bigint")
    erased = erased_constituents(requests, tables[T.CONSTITUENTS])
    assert sorted(r[0] for r in erased.collect()) == [2, 3]
    rest = {name: sorted((tuple(r) for r in df.collect()), key=str) for name, df in without_people(tables, erased).items()}
    assert rest == {
        T.CONSTITUENTS: [(1, "k"), (4, None), (5, None)],
        T.DEMOGRAPHICS: [(4,)],
        T.BRIDGE: [(1, 13), (4, 11)],
        T.EMAILS: [(4, 101), (None, 102)],
        T.PROSPECTS: [(101,), (102,)],
        T.PROSPECT_DEMOGRAPHICS: [(103,)],
        T.ADDRESSES: [(11,), (13,), (14,)],
    }


def test_pairs_of_attributes(spark):
    rows = spark.createDataFrame([(1, "a", None), (1, "a", None), (1, "A", 0.0), (None, None, -0.0)], "x int, y string, z double")
    got = {tuple(r) for r in pair_uniqueness(rows, ["x", "y", "z"]).collect()}
    assert got == {("x", "y", 3, 2, 2), ("x", "z", 3, 2, 2), ("y", "z", 3, 2, 2)}
    assert {tuple(r)[2:] for r in pair_uniqueness(rows.limit(0), ["x", "y", "z"]).collect()} == {(0, 0, 0)}


def test_guard_holds_back_broken_sources(spark, lake):
    names = lambda rows: FrameSource({T.PROSPECTS: spark.createDataFrame(rows, "ProspectSK bigint, IndividualFirstName string, IndividualLastName string")})
    run = lambda rows: tuple(guarded_refresh(spark, names(rows), lake, [S.PROSPECT]).first())[1:]
    kept = lambda: read_table_snapshot(spark, lake, S.PROSPECT).count()
    assert run([(i, "", "Lee") for i in range(4)]) == (0, 4, 0, True)
    assert run([(1, "", "Lee")]) == (4, 1, 0, False) and kept() == 4
    assert run([(i, None, "Lee") for i in range(9)]) == (4, 9, 1, False) and kept() == 4
    assert run([(1, "", "Lee"), (2, None, None)]) == (4, 2, 0, True) and kept() == 2


def test_address_versions_follow_the_nights(spark, lake):
    schema = "AddressSK bigint, CityName string, PostalCode string, PostalCodeExtension string, CountryCode string, CountryDescription string, StreetLine string"
    night = lambda day, rows: {
        (r["AddressSK"], r["CityName"], r["valid_from"].day, r["valid_to"] and r["valid_to"].day)
        for r in update_address_history(spark, spark.createDataFrame([(k, c, None, None, None, None, "s") for k, c in rows], schema), lake, dt.date(2024, 1, day)).collect()
    }
    first = {(1, "Ulm", 1, None), (2, None, 1, None), (3, "Bonn", 1, None)}
    assert night(1, [(1, "Ulm"), (2, None), (3, "Bonn")]) == night(1, [(1, "Ulm"), (2, None), (3, "Bonn")]) == first
    second = {(1, "Ulm", 1, 2), (1, "ulm", 2, None), (2, None, 1, None), (3, "Bonn", 1, 2)}
    assert night(2, [(1, "ulm"), (2, None)]) == second
    third = {(1, "Ulm", 1, 2), (1, "ulm", 2, 3), (1, "Ulm", 3, None), (2, None, 1, None), (3, "Bonn", 1, 2), (3, "Bonn", 3, None)}
    assert night(3, [(1, "Ulm"), (2, None), (3, "Bonn")]) == night(3, [(1, "Ulm"), (2, None), (3, "Bonn")]) == third
