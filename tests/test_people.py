"""Pseudonymous lakes and exports of one person's data, worked out by hand on small made-up tables."""

import hashlib
import hmac
import json

import pytest
from pyspark.sql import functions as F

from lakeload.operators.columns import MissingColumnError
from lakeload.operators.pseudonyms import PSEUDONYM_LENGTH, pseudonymise
from lakeload.plans import specs as S
from lakeload.plans import tables as T
from lakeload.plans.access import PERSONAL_TABLES, person_keys, person_records
from lakeload.plans.joinable import joinable_masked_load, publish_joinable
from lakeload.plans.loads import read_table_snapshot
from lakeload.sources import FrameSource
from tests.conftest import sf_dir

SECRET = "made up for this test"


def _hmac(kind, key, secret=SECRET):
    return hmac.new(secret.encode(), f"{kind}:{key}".encode(), hashlib.sha256).hexdigest()[:PSEUDONYM_LENGTH]


@pytest.mark.parametrize("secret", [SECRET, "long " * 20])
def test_pseudonyms_are_keyed_hashes(spark, capsys, secret):
    rows = spark.createDataFrame([(7, "a", 7), (None, "b", None), (7, "c", 8)], "id bigint, v string, other int")
    hidden = pseudonymise(rows, {"ID": "x", "other": "y"}, secret)
    assert hidden.columns == ["ID", "v", "other"]
    a, b, c = (tuple(r) for r in sorted(hidden.collect(), key=lambda r: r["v"]))
    assert a == (_hmac("x", 7, secret), "a", _hmac("y", 7, secret))
    assert b == (None, "b", None) and c[0] == a[0] and c[2] == _hmac("y", 8, secret)
    hidden.explain(True)
    plan = capsys.readouterr().out.lower()
    key = (secret.encode() if len(secret) <= 64 else hashlib.sha256(secret.encode()).digest()).ljust(64, b"\0")
    for shown in (secret.encode(), key, bytes(x ^ 0x36 for x in key), bytes(x ^ 0x5C for x in key)):
        assert shown[:8].hex() not in plan
    assert secret not in plan


def test_pseudonyms_refuse_missing_keys_and_short_secrets(spark):
    with pytest.raises(MissingColumnError):
        pseudonymise(spark.range(3), {"renamed": "x"}, SECRET)
    with pytest.raises(ValueError, match="at least"):
        pseudonymise(spark.range(3), {"id": "x"}, "short")


def test_order_of_rows_does_not_give_keys_away(spark):
    hidden = [r[0] for r in pseudonymise(spark.range(500).coalesce(1), {"id": "x"}, SECRET).coalesce(1).collect()]
    assert sorted(hidden) == sorted(_hmac("x", i) for i in range(500))
    assert hidden != [_hmac("x", i) for i in range(500)]


def test_joinable_lake_masks_the_rest_and_repeats_its_pseudonyms(spark, lake, tmp_path):
    joinable_masked_load(spark, sf_dir("sf0.001"), lake, "2024-01-01", SECRET)
    emails = read_table_snapshot(spark, lake, S.EMAIL)
    source = T.read(spark, sf_dir("sf0.001"), T.EMAILS)
    pair = lambda r: (r[0], r[1] and _hmac("constituent", r[1]), r[2] and _hmac("prospect", r[2]))
    assert {tuple(r) for r in emails.select("EmailAddressSK", "ConstituentSK", "ProspectID").collect()} == {
        pair(r) for r in source.select("EmailAddressSK", "ConstituentSK", "ProspectID").collect()
    }
    assert [tuple(r) for r in emails.select("EmailAddressNK", "CEREmailID").distinct().collect()] == [("masked", "masked")]
    demographics = read_table_snapshot(spark, lake, S.DEMOGRAPHIC)
    assert demographics.columns[: 1 + len(S.DEMOGRAPHIC.keep)] == ["ConstituentSK", *S.DEMOGRAPHIC.keep]
    assert [tuple(r) for r in demographics.select(*S.DEMOGRAPHIC.mask).distinct().collect()] == [("masked",) * len(S.DEMOGRAPHIC.mask)]
    again = str(tmp_path / "again")
    joinable_masked_load(spark, sf_dir("sf0.001"), again, "2024-01-01", SECRET)
    for spec in S.ALL_TABLES:
        one, two = read_table_snapshot(spark, lake, spec), read_table_snapshot(spark, again, spec)
        assert one.count() == T.read(spark, sf_dir("sf0.001"), spec.source.extract).count()
        assert one.exceptAll(two).count() == 0


def test_joinable_report_covers_empty_tables(spark, lake):
    empty = FrameSource({name: T.read(spark, sf_dir("sf0.001"), name).limit(0) for name in T.SOURCE_TABLES})
    rows = [tuple(r) for r in publish_joinable(spark, empty, lake, SECRET).collect()]
    assert len(rows) == 6 and {r[2:] for r in rows} == {(0, 0)}


def test_export_reaches_every_table_once(spark):
    frame = spark.createDataFrame
    tables = {
        T.CONSTITUENTS: frame([(1, "k"), (2, "k"), (3, "k"), (4, ""), (5, ""), (6, None)], "ConstituentSK bigint, C360ConstituentNK string"),
        T.DEMOGRAPHICS: frame([(2, None), (4, 0)], "ConstituentSK bigint, Age int"),
        T.FORMER_NAMES: frame([(3, "Ann"), (3, "Ann"), (6, "Bo")], "ConstituentSK bigint, FormerName string"),
        T.BRIDGE: frame([(2, 10), (3, 10), (3, None), (4, 11), (1, 12)], "ConstituentSK bigint, AddressSK bigint"),
        T.ADDRESSES: frame([(10, "", None), (11, "x", b"\x00"), (12, "y", None)], "AddressSK bigint, StreetLine string, v binary"),
        T.EMAILS: frame([(50, 2, 100), (51, 3, 100), (52, 5, 101), (53, None, 102)], "EmailAddressSK bigint, ConstituentSK bigint, ProspectID bigint"),
        T.PROSPECTS: frame([(100,), (101,), (102,)], "ProspectSK bigint"),
        T.PROSPECT_DEMOGRAPHICS: frame([(100,), (100,)], "ProspectSK bigint"),
        T.PROSPECT_CONTACTS: frame([(101,), (103,)], "ProspectSK bigint"),
    }
    assert set(tables) == set(PERSONAL_TABLES)
    keys = person_keys(frame([(2,), (3,), (4,), (4,), (1,), (None,)], "ConstituentSK bigint"), tables[T.CONSTITUENTS])
    assert sorted(tuple(r) for r in keys.collect()) == [(2, 2), (2, 3), (3, 2), (3, 3), (4, 4)]
    got = person_records(tables, keys)
    person = [
        (T.CONSTITUENTS, 2), (T.CONSTITUENTS, 3), (T.DEMOGRAPHICS, 2), (T.FORMER_NAMES, 3), (T.FORMER_NAMES, 3),
        (T.BRIDGE, 2), (T.BRIDGE, 3), (T.BRIDGE, 3), (T.ADDRESSES, 10), (T.EMAILS, 50), (T.EMAILS, 51),
        (T.PROSPECTS, 100), (T.PROSPECT_DEMOGRAPHICS, 100), (T.PROSPECT_DEMOGRAPHICS, 100),
    ]
    other = [(T.CONSTITUENTS, 4), (T.DEMOGRAPHICS, 4), (T.BRIDGE, 4), (T.ADDRESSES, 11)]
    assert sorted(tuple(r)[:3] for r in got.collect()) == sorted([(2, *r) for r in person] + [(3, *r) for r in person] + [(4, *r) for r in other])
    address = lambda key: json.loads(got.where((F.col("table_name") == T.ADDRESSES) & (F.col("record_key") == key)).first()["record"])
    assert address(10) == {"AddressSK": 10, "StreetLine": "", "v": None}
    assert address(11) == {"AddressSK": 11, "StreetLine": "x", "v": "AA=="}
