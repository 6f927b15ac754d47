"""Bridge queries on a tiny hand-built warehouse, with expectations worked out by hand."""

import datetime as dt

import pytest

from lakeload.plans import bridge

T0 = dt.datetime(2020, 1, 1)
T1 = dt.datetime(2021, 1, 1)

# Made-up constituents, addresses and links for the test.
CONSTITUENTS = [(1, "C360-00000000001", "Anonymous Donor"), (2, "C360-00000000002", "Ann Lee"), (3, None, "Bo Li"), (4, "C360-00000000004", "Cy Dee")]
ADDRESSES = [
    (10, "10 Main St", " springfield ", "01234", None, "us", "United States"),
    (11, "11 Main St", "Springfield", "01234", "0001", "US ", "United States"),
    (12, "12 High St", "", "99999", None, "ca", "Canada"),
]
BRIDGE = [
    (1, 10, True, "Active", T0),
    (1, 10, True, "Active", T0),
    (1, 10, True, "active", T0),
    (2, 10, None, "Active", T0),
    (2, 11, True, "Active", T0),
    (2, 11, False, "Active", T1),
    (3, 12, False, None, T0),
    (3, None, True, None, T0),
    (5, 11, True, "Active", T0),
    (2, 99, True, "Active", T0),
]


@pytest.fixture()
def tables(spark):
    c = spark.createDataFrame(CONSTITUENTS, "ConstituentSK bigint, C360ConstituentNK string, FullName string")
    a = spark.createDataFrame(
        ADDRESSES,
        "AddressSK bigint, StreetLine string, CityName string, PostalCode string, PostalCodeExtension string, "
        "CountryCode string, CountryDescription string",
    )
    b = spark.createDataFrame(
        BRIDGE,
        "ConstituentSK bigint, AddressSK bigint, ConstituentAddressPreferredIndicator boolean, LinkStatus string, ETLModifiedDate timestamp",
    )
    return c, a, b


def _rows(df, key=None):
    return sorted((tuple(r) for r in df.collect()), key=key or (lambda t: tuple((x is None, x) for x in t)))


def test_preferred_address(tables):
    c, a, b = tables
    got = {r[0]: tuple(r)[1:] for r in bridge.preferred_address(c, b, a).collect()}
    assert got == {
        1: ("C360-00000000001", 10, " springfield ", "01234", "us", 1),
        2: ("C360-00000000002", 11, "Springfield", "01234", "US ", 1),
        3: (None, None, None, None, None, 0),
        4: ("C360-00000000004", None, None, None, None, 0),
    }


def test_orphan_links(tables):
    c, a, b = tables
    assert _rows(bridge.orphan_links(b, c, a)) == _rows_of([(2, 99, False, True, 1), (3, None, False, True, 1), (5, 11, True, False, 1)])


def _rows_of(rows):
    return sorted(rows, key=lambda t: tuple((x is None, x) for x in t))


def test_preferred_conflicts(tables):
    _, _, b = tables
    # 1: one preferred address; 2: addresses 11 and 99 preferred (10's flag is null); 3: none preferred on 12.
    assert _rows(bridge.preferred_conflicts(b)) == [(2, 3, 2), (3, 1, 0)]


def test_country_rollup(tables):
    c, a, b = tables
    # Known constituents 1-3 link to 10 (US), 11 (US), 12 (CA); constituent 5 is unknown.
    assert _rows(bridge.country_rollup(b, a, c)) == [("CA", 1, 1), ("US", 2, 2)]


def test_top_cities_leave_out_empty_city(tables):
    c, a, b = tables
    assert [tuple(r) for r in bridge.top_cities(b, a, c).collect()] == [(1, "SPRINGFIELD", 2)]


def test_address_count_distribution(tables):
    _, _, b = tables
    # 1 -> {10}; 2 -> {10, 11, 99}; 3 -> {12}; 5 -> {11}
    assert _rows(bridge.address_count_distribution(b)) == [(1, 3, 5), (3, 1, 2)]


def test_repeated_links(tables):
    _, _, b = tables
    # (1, 10): three rows, two distinct (status case differs); (2, 11): two rows, two distinct.
    assert _rows(bridge.repeated_links(b)) == [(1, 10, 3, 2), (2, 11, 2, 2)]


def test_without_address(tables):
    c, a, b = tables
    assert _rows(bridge.without_address(c, b, a)) == [(4, "C360-00000000004")]


def test_busiest(tables):
    c, _, b = tables
    rows = [tuple(r) for r in bridge.busiest(b, c, k=3).orderBy("row_rank").collect()]
    assert rows == [(1, 2, "Ann Lee", 4, 0.4), (2, 1, "Anonymous Donor", 3, 0.3), (3, 3, "Bo Li", 2, 0.2)]
