"""Households, the mailing list and value profiles on tiny hand-built tables."""

from lakeload.plans import households, profiling


def test_households_and_mailing_list(spark):
    # Made-up links: 1-2 share address 10, 2-3 share 11 (one household of three); 4 alone at 12;
    # 5 has only a null address; 6 links to 13, which is not in the address table.
    bridge = spark.createDataFrame(
        [(1, 10, False), (2, 10, True), (2, 11, None), (3, 11, True), (4, 12, False), (5, None, True), (6, 13, True)],
        "ConstituentSK bigint, AddressSK bigint, ConstituentAddressPreferredIndicator boolean",
    )
    addresses = spark.createDataFrame(
        [(10, "Oslo", "0150", "NO"), (11, "Bergen", "5003", "NO"), (12, "Ski", "1400", "NO")],
        "AddressSK bigint, CityName string, PostalCode string, CountryCode string",
    )
    constituents = spark.createDataFrame([(i, f"NK{i}") for i in range(1, 7)], "ConstituentSK bigint, C360ConstituentNK string")
    homes = {r[0]: (r[1], r[2]) for r in households.address_households(bridge).collect()}
    assert homes == {1: (1, 3), 2: (1, 3), 3: (1, 3), 4: (4, 1), 6: (6, 1)}
    mail = sorted(tuple(r) for r in households.mailing_list(constituents, bridge, addresses).collect())
    # Each preferred address gets one mailing, to its smallest constituent;
    # 4 has no preferred address and 6's address is unknown, so they get no row.
    assert mail == [(1, 3, 2, 10, "Oslo", "0150", "NO"), (1, 3, 3, 11, "Bergen", "5003", "NO")]


def test_value_frequencies_and_profile(spark):
    df = spark.createDataFrame(
        [("A", 1, True), ("A", None, False), (None, 1, True), ("a ", 2, None)],
        "Education string, EthnicIqZip4 int, GrandChildrenIndicator boolean",
    )
    freq = {(r[0], r[1]): (r[2], r[3]) for r in profiling.value_frequencies(df, ["Education", "EthnicIqZip4", "GrandChildrenIndicator"]).collect()}
    assert freq == {
        ("Education", "A"): (2, 0.5),
        ("Education", None): (1, 0.25),
        ("Education", "a "): (1, 0.25),
        ("EthnicIqZip4", "1"): (2, 0.5),
        ("EthnicIqZip4", None): (1, 0.25),
        ("EthnicIqZip4", "2"): (1, 0.25),
        ("GrandChildrenIndicator", "true"): (2, 0.5),
        ("GrandChildrenIndicator", "false"): (1, 0.25),
        ("GrandChildrenIndicator", None): (1, 0.25),
    }
    prof = {r[1]: tuple(r)[2:] for r in profiling.column_profile(df, "t").collect()}
    assert prof == {"Education": (4, 1, 2), "EthnicIqZip4": (4, 1, 2), "GrandChildrenIndicator": (4, 1, 2)}
