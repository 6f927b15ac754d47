"""Email, address, prospect and constituent queries on tiny hand-built tables, expectations by hand."""

from lakeload.plans import addresses, constituents, emails, prospects


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((x is None, x) for x in t))


def _emails(spark):
    # Made-up email records for the test.
    rows = [
        (1, " Ann@Example.org", 50, "E1", 1, 1, "Donor", "Valid"),
        (2, "ann@example.org ", None, "e2", 2, 1, "donor", "Valid"),
        (3, "noemail@unknown.invalid", None, None, 3, 2, "Donor", "Invalid"),
        (4, "noemail@unknown.invalid", 51, None, 4, 2, "Donor", "Invalid"),
        (5, "bob at example.org", None, "E5", 5, None, None, "Valid"),
        (6, "   ", 52, None, 6, 99, "Donor", "Valid"),
        (7, None, None, None, None, 1, "Donor", "Valid"),
        (8, "x@", 53, None, 1, 1, "Prospect", None),
    ]
    return spark.createDataFrame(
        rows,
        "EmailAddressSK bigint, EmailAddressNK string, ProspectID bigint, CEREmailID string, "
        "ConstituentSK bigint, SourceSK bigint, Segment string, EmailStatus string",
    )


def test_shared_addresses(spark):
    assert _rows(emails.shared_addresses(_emails(spark))) == [
        ("ann@example.org", 2, 2, 2, 1),
        ("noemail@unknown.invalid", 2, 2, 2, 1),
    ]


def test_domain_profile(spark):
    assert _rows(emails.domain_profile(_emails(spark))) == [
        ("example.org", 2, 1),
        ("unknown.invalid", 2, 1),
        (None, 2, 2),
    ]


def test_segment_status_counts(spark):
    assert _rows(emails.segment_status_counts(_emails(spark))) == [
        ("Donor", "Invalid", 2, 1, 0),
        ("Donor", "Valid", 3, 2, 2),
        ("Prospect", None, 1, 1, 0),
        ("donor", "Valid", 1, 0, 0),
        (None, "Valid", 1, 0, 0),
    ]


def test_hygiene_profile(spark):
    got = {r["check"]: r["row_count"] for r in emails.hygiene_profile(_emails(spark)).collect()}
    assert got == {
        "null": 1,
        "blank": 1,
        "edge_blanks": 2,
        "upper_case": 1,
        "at_word": 1,
        "email_shaped": 4,
        "not_email_shaped": 2,
        "too_long": 0,
        "non_ascii": 0,
    }


def _addresses(spark):
    rows = [
        (1, "1 Elm St", "Oslo", "0150", None, "NO", "Norway"),
        (2, " 1 elm st ", "OSLO ", "0150", "12", "no", "Norway "),
        (3, "1  Elm St", "Oslo", "0150", None, "NO", "Norway"),
        (4, "9 Oak Rd", None, "150", None, "NO", None),
        (5, "9 Oak Rd", None, "150", None, "NO", None),
        (6, None, "Bergen", "5003", None, None, None),
        (7, "7 Ash", "Bergen", "", None, "no", "norway"),
        (8, "K1A", "Ottawa", "K1A 0B1", "x", "CA", "Canada"),
    ]
    return spark.createDataFrame(
        rows,
        "AddressSK bigint, StreetLine string, CityName string, PostalCode string, PostalCodeExtension string, "
        "CountryCode string, CountryDescription string",
    )


def test_same_postal_address(spark):
    assert _rows(addresses.same_postal_address(_addresses(spark))) == [
        ("1 ELM ST", "OSLO", "0150", "NO", 2, 1),
        ("9 OAK RD", None, "150", "NO", 2, 4),
    ]


def test_code_description_pairs(spark):
    assert _rows(addresses.code_description_pairs(_addresses(spark))) == [
        ("CA", "Canada", 1, 1),
        ("NO", "Norway", 2, 2),
        ("NO", None, 2, 2),
        ("no", "Norway ", 1, 2),
        ("no", "norway", 1, 2),
        (None, None, 1, 1),
    ]


def test_postal_shapes(spark):
    assert _rows(addresses.postal_shapes(_addresses(spark))) == [
        ("", 1, 0),
        ("999", 2, 0),
        ("9999", 4, 1),
        ("A9A 9A9", 1, 1),
    ]


def test_prospect_queries(spark):
    p = spark.createDataFrame(
        [(50, " ann ", "Lee"), (51, "ANN", "lee "), (52, None, "Lee"), (53, None, "LEE"), (54, "", "Lee"), (55, "", "lee")],
        "ProspectSK bigint, IndividualFirstName string, IndividualLastName string",
    )
    assert _rows(prospects.duplicate_names(p)) == [("", "LEE", 2), ("ANN", "LEE", 2), (None, "LEE", 2)]
    links = _rows(prospects.email_links(p, _emails(spark)))
    assert links == [(50, True, 1), (51, True, 1), (52, True, 1), (53, True, 1), (54, True, 0), (55, True, 0), (None, False, 0)]
    d = spark.createDataFrame(
        [(50, 30, "F"), (50, 31, "F"), (50, None, "f"), (51, 40, None), (52, None, None), (52, 40, " M")],
        "ProspectSK bigint, IndividualAge int, IndividualGender string",
    )
    assert _rows(prospects.demographic_repeats(d)) == [(50, 3, 2, 2), (52, 2, 1, 1)]
    assert _rows(prospects.gender_age_profile(d)) == [
        (" M", 1, 1, 40, 40, 40.0),
        ("F", 2, 2, 30, 31, 30.5),
        ("f", 1, 0, None, None, None),
        (None, 2, 1, 40, 40, 40.0),
    ]


def test_constituent_queries(spark):
    c = spark.createDataFrame(
        [(1, "NK1", 1), (2, "NK1", 2), (3, None, None), (4, None, 99), (5, "NK5", 1)],
        "ConstituentSK bigint, C360ConstituentNK string, SourceSK bigint",
    )
    assert _rows(constituents.natural_key_check(c)) == [("NK1", 2, 1, 2), (None, 2, 3, 4)]
    demo = spark.createDataFrame([(1, 40), (2, None), (8, 50)], "ConstituentSK bigint, Age int")
    assert {r[0]: r[1] for r in constituents.coverage(c, demo).collect()} == {
        "matched": 2,
        "no_demographics": 3,
        "orphan_demographics": 1,
    }
    src = spark.createDataFrame([(1, "Web"), (2, "Mail"), (3, "Phone")], "SourceSK bigint, SourceName string")
    assert _rows(constituents.per_source_system(src, c, _emails(spark))) == [
        (1, "Web", 2, 4),
        (2, "Mail", 1, 2),
        (3, "Phone", 0, 0),
        (None, None, 2, 2),
    ]
