"""Prospect-to-constituent matching on small hand-built tables with awkward rows."""

from lakeload.plans.matching import match_prospects
from lakeload.plans.solicitation import mailing_per_home

# Made-up people, addresses and email addresses for the test.
PROSPECTS = [
    (1, "Ann", "Lee"),
    (2, "  bob ", "SMITH"),
    (3, None, "Lee"),
    (4, "Cy", "Dee"),
    (5, "Zed", "Nobody"),
    (6, "Eve", "Moss"),
    (7, "", "Lee"),
]
CONSTITUENTS = [
    (11, "ANN LEE"),
    (12, "Bob  Smith"),
    (13, "Cy Dee"),
    (14, "cy dee "),
    (16, "Other Name"),
    (17, "Eve Moss"),
    (18, " Lee"),
    (19, None),
]
EMAILS = [
    # EmailAddressSK, EmailAddressNK, ProspectID, ConstituentSK
    (100, "ann@example.org", 1, 11),
    (101, "bob@example.org", 2, None),
    (102, " BOB@example.org", None, 12),
    (103, "noemail@unknown.invalid", None, 13),
    (104, "noemail@unknown.invalid", None, 14),
    (105, "NoEmail@unknown.invalid ", 5, None),
    (106, "eve@example.org", 6, 16),
    (107, None, 4, None),
    (108, "ghost@example.org", 99, 11),
    (109, "lost@example.org", 7, 555),
]
BRIDGE = [(16, 1, True), (17, 1, False), (17, None, None), (13, 2, True), (13, 2, True)]
ADDRESSES = [(1,), (2,)]


def _run(spark):
    prospects = spark.createDataFrame(PROSPECTS, "ProspectSK bigint, IndividualFirstName string, IndividualLastName string")
    constituents = spark.createDataFrame(CONSTITUENTS, "ConstituentSK bigint, FullName string")
    emails = spark.createDataFrame(EMAILS, "EmailAddressSK bigint, EmailAddressNK string, ProspectID bigint, ConstituentSK bigint")
    bridge = spark.createDataFrame(BRIDGE, "ConstituentSK bigint, AddressSK bigint, ConstituentAddressPreferredIndicator boolean")
    addresses = spark.createDataFrame(ADDRESSES, "AddressSK bigint")
    out = match_prospects(prospects, emails, constituents, bridge, addresses)
    return {r["ProspectSK"]: tuple(r)[1:] for r in out.collect()}


def test_match_levels_and_evidence(spark):
    got = _run(spark)
    assert got == {
        1: (11, "name_and_email", 1, 1, True, False),
        2: (12, "name_and_email", 1, 1, True, False),
        3: (None, "none", 0, 0, False, False),
        4: (None, "ambiguous_name", 0, 2, False, False),
        5: (None, "none", 0, 0, False, False),
        6: (16, "email_and_shared_address", 1, 1, False, True),
        7: (None, "none", 0, 0, False, False),
    }


def test_one_row_per_prospect(spark):
    assert sorted(_run(spark)) == [p[0] for p in PROSPECTS]


def _match(spark, prospects, constituents, emails, bridge=(), addresses=()):
    frames = [
        spark.createDataFrame(prospects, "ProspectSK bigint, IndividualFirstName string, IndividualLastName string"),
        spark.createDataFrame(emails, "EmailAddressNK string, ProspectID bigint, ConstituentSK bigint"),
        spark.createDataFrame(constituents, "ConstituentSK bigint, FullName string"),
        spark.createDataFrame(list(bridge), "ConstituentSK bigint, AddressSK bigint"),
        spark.createDataFrame(list(addresses), "AddressSK bigint"),
    ]
    return {r["ProspectSK"]: (r["ConstituentSK"], r["match_level"]) for r in match_prospects(*frames).collect()}


def test_ties_are_ambiguous_until_other_evidence_decides(spark):
    # Made-up people: two constituents stand behind each prospect's email records.
    prospects = [(1, "Ann", "Lee"), (2, "Bo", "Day"), (3, "Cy", "Fox")]
    constituents = [(11, "X"), (12, "Y"), (13, "Bo Day"), (14, "Z"), (15, "Cy Fox"), (16, "W"), (17, "V")]
    emails = [("a", 1, 11), ("b", 1, 12), ("c", 2, 13), ("d", 2, 14), ("e", 3, 16), ("f", 3, 17)]
    got = _match(spark, prospects, constituents, emails, [(15, 5), (17, 5), (16, 6)], [(5,), (6,)])
    assert got == {1: (None, "ambiguous_email"), 2: (13, "name_and_email"), 3: (17, "email_and_shared_address")}


def test_placeholder_is_never_matched(spark):
    got = _match(spark, [(1, "Anonymous", "Donor")], [(1, "Anonymous Donor"), (2, "Q")], [("a", 1, 1)])
    assert got == {1: (None, "none")}


def test_contact_lines_and_former_names_are_evidence(spark):
    # Made-up people: 1 moved in under a maiden name, 2 only shares a home, 3 is known by email, 4 matches two records.
    frame = spark.createDataFrame
    prospects = frame([(1, "Ann", "Lee"), (2, "Bo", "Day"), (3, "Cy", "Fox"), (4, "Di", "Elm"), (5, "No", "Body")], "ProspectSK bigint, IndividualFirstName string, IndividualLastName string")
    constituents = frame([(11, "Ann Day"), (12, "Other"), (13, "Di Elm"), (14, "di elm"), (15, "Ann Lee")], "ConstituentSK bigint, FullName string")
    former = frame([(11, "ann  LEE "), (11, None), (99, "No Body")], "ConstituentSK bigint, FormerName string")
    emails = frame([("cy@example.org", None, 12)], "EmailAddressNK string, ProspectID bigint, ConstituentSK bigint")
    bridge = frame([(11, 1), (11, 1), (13, 2), (14, 2), (15, 3)], "ConstituentSK bigint, AddressSK bigint")
    addresses = frame([(1, "Elm 1", "0123"), (2, "Oak 2", "9"), (3, "Elm 1", None)], "AddressSK bigint, StreetLine string, PostalCode string")
    lines = [(1, None, " elm 1", "0123 ", None), (2, "Bo Day", "ELM 1", "0123", None), (3, None, None, None, " CY@example.org"), (4, "D. Elm", "oak 2", "9", None)]
    contacts = frame(lines, "ProspectSK bigint, MailingName string, StreetLine string, PostalCode string, EmailAddress string")
    rows = match_prospects(prospects, emails, constituents, bridge, addresses, contacts, former).collect()
    assert {r["ProspectSK"]: (r["ConstituentSK"], r["match_level"]) for r in rows} == {
        1: (11, "name_and_home"),
        2: (None, "none"),
        3: (12, "email"),
        4: (None, "ambiguous_home"),
        5: (None, "none"),
    }


def test_one_mailing_per_home(spark):
    schema = "ProspectSK bigint, MailingName string, StreetLine string, PostalCode string, CityName string, CountryCode string"
    lines = [
        (3, "C", "Elm 1", "01", "Ulm", "DE"),
        (2, None, " ELM 1", "01 ", "ulm", None),
        (2, None, " ELM 1", "01 ", "ulm", None),
        (2, "B", "Oak", "5", "Bonn", "DE"),
        (1, "A", "elm 1", "01", "Ulm", "DE"),
        (4, "D", "elm 1", " ", "Ulm", "DE"),
    ]
    strangers = spark.createDataFrame([(2,), (3,), (4,)], "ProspectSK bigint")
    got = {tuple(r) for r in mailing_per_home(strangers, spark.createDataFrame(lines, schema)).collect()}
    assert got == {("ELM 1", "01", 2, 2, None, "ulm", None), ("OAK", "5", 2, 1, "B", "Bonn", "DE")}
