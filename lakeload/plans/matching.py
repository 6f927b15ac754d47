"""Linking purchased prospects to existing constituents, so donors are not solicited as strangers.

Evidence is gathered without pairing every prospect with every constituent that
shares a common value: a common name or a placeholder email address would turn
that into a quadratic join. Instead a value counts as evidence only when it
identifies one constituent, and values held by several constituents are reported
as ambiguous with their candidate count:

* **email record**: an email record that names both the prospect and a constituent;
* **email address**: a prospect's normalised email address held by exactly one
  constituent;
* **name and home**: one of the prospect's names, at a street and postal code where list vendors found them,
  is a present or former name of a constituent linked to an address there;
* **name**: the prospect's normalised "FIRST LAST" equal to exactly one
  constituent's normalised present or former name;
* **shared address**: the name match and an email match are different constituents
  with a postal address in common.

Several constituents behind a prospect's email evidence are a tie. It is settled by the name or a
shared address, and reported as ambiguous otherwise. The placeholder constituent is never matched.

Each piece is a grouping or a key lookup, so the work grows linearly with the
tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.functions.text import normalise_lower, normalise_upper
from lakeload.operators.skew import lookup_join
from lakeload.plans import tables as T
from lakeload.plans.bridge import A, C
from lakeload.plans.loads import shared_folder

P = "ProspectSK"
# "Anonymous Donor" stands for many people.
PLACEHOLDER_CONSTITUENT = 1


def person_name(c) -> F.Column:
    """Trimmed, upper-cased name with inner runs of white space made one blank; empty is null."""
    return normalise_upper(F.regexp_replace(c, r"\s+", " "))


def home_key() -> F.Column:
    """Street and postal code of an address without regard to case and surrounding blanks; null if either is missing."""
    street, postal = normalise_upper("StreetLine"), normalise_upper("PostalCode")
    return F.when(street.isNotNull() & postal.isNotNull(), F.struct(street.alias("street"), postal.alias("postal_code")))


def constituent_names(constituents: DataFrame, former_names: DataFrame | None) -> DataFrame:
    """Distinct (constituent, normalised name) pairs from present and former names."""
    names = constituents.select(C, person_name(F.col("FullName")).alias("name"))
    if former_names is not None:
        former = former_names.select(C, person_name(F.col("FormerName")).alias("name"))
        names = names.unionAll(former.join(constituents.select(C), C, "left_semi"))
    return names.where(F.col("name").isNotNull()).distinct()


def home_evidence(prospect_names: DataFrame, contacts: DataFrame, names: DataFrame, bridge: DataFrame, addresses: DataFrame) -> DataFrame:
    """Per prospect the constituents with one of its names at one of its homes: how many, and the smallest.

    A name at a home is looked up by key. It belongs to one person, or to a few records of one.
    """
    at = contacts.select(P, home_key().alias("home"), person_name(F.col("MailingName")).alias("name")).where(F.col("home").isNotNull())
    own = at.select(P, "home").join(prospect_names, P)
    sought = at.select(P, "home", "name").unionByName(own.select(P, "home", "name")).where(F.col("name").isNotNull()).distinct()
    homes = addresses.select(A, home_key().alias("home")).where(F.col("home").isNotNull())
    live = lookup_join(bridge.select(C, A).distinct(), homes, A).select(C, "home").distinct()
    known = live.join(names, C).groupBy(F.struct("name", "home").alias("person")).agg(F.count_distinct(C).alias("people"), F.min(C).alias("first"))
    found = lookup_join(sought.select(P, F.struct("name", "home").alias("person")), known, "person")
    one = (F.max("people") == 1) & (F.min("first") == F.max("first"))
    return found.groupBy(P).agg(F.lit(True).alias("at_home"), F.when(one, F.min("first")).alias("home_constituent"))


def email_evidence(emails: DataFrame, constituents: DataFrame, contacts: DataFrame | None = None) -> DataFrame:
    """Distinct (prospect, constituent) pairs from email records and identifying email addresses, vendors' contact lines included."""
    known = constituents.select(C)
    norm = emails.select("ProspectID", C, normalise_lower("EmailAddressNK").alias("addr"))
    direct = norm.where(F.col("ProspectID").isNotNull() & F.col(C).isNotNull()).select(
        F.col("ProspectID").alias(P), C
    )
    holders = (
        norm.where(F.col(C).isNotNull() & F.col("addr").isNotNull())
        .join(known, C, "left_semi")
        .groupBy("addr")
        .agg(F.count_distinct(C).alias("holders"), F.min(C).alias(C))
        .where(F.col("holders") == 1)
        .select("addr", C)
    )
    prospect_addresses = norm.where(F.col("ProspectID").isNotNull() & F.col("addr").isNotNull()).select(
        F.col("ProspectID").alias(P), "addr"
    )
    if contacts is not None:
        delivered = contacts.select(P, normalise_lower("EmailAddress").alias("addr"))
        prospect_addresses = prospect_addresses.unionAll(delivered.where(F.col("addr").isNotNull()))
    # A placeholder address can be on a large share of prospect rows: a hot-key join.
    via_address = lookup_join(prospect_addresses, holders, "addr").select(P, C)
    return direct.unionAll(via_address).join(known, C, "left_semi").distinct()


def match_prospects(
    prospects: DataFrame,
    emails: DataFrame,
    constituents: DataFrame,
    bridge: DataFrame,
    addresses: DataFrame,
    contacts: DataFrame | None = None,
    former_names: DataFrame | None = None,
) -> DataFrame:
    """One row per prospect with its best constituent match, the match level and the evidence counts.

    ``contacts`` are the lines that list vendors deliver and ``former_names`` earlier names of constituents; both may be missing.
    """
    constituents = constituents.where(F.col(C) != PLACEHOLDER_CONSTITUENT)
    # Read by three joins below, so it is computed once.
    pairs = email_evidence(emails, constituents, contacts).checkpoint()
    by_email = pairs.groupBy(P).agg(F.count(F.lit(1)).alias("email_constituents"), F.min(C).alias("email_constituent"))
    all_names = constituent_names(constituents, former_names)
    names = all_names.groupBy("name").agg(F.count(F.lit(1)).alias("name_candidates"), F.min(C).alias("name_min"))
    first, last = normalise_upper("IndividualFirstName"), normalise_upper("IndividualLastName")
    full = F.concat_ws(" ", first, last)
    both = first.isNotNull() & last.isNotNull()
    prospect_names = prospects.select(P, F.when(both, person_name(full)).alias("name"))
    # Names repeat heavily among prospects, so a common name is a hot key here.
    base = lookup_join(prospect_names, names, "name", "left").select(
        P,
        F.coalesce("name_candidates", F.lit(0)).cast("bigint").alias("name_candidates"),
        F.when(F.col("name_candidates") == 1, F.col("name_min")).alias("name_constituent"),
    ).checkpoint()
    # Only prospects with both a name match and email evidence reach the address test.
    named = base.where(F.col("name_constituent").isNotNull()).select(P, "name_constituent").distinct()
    evidence = pairs.join(named, P)
    agree = evidence.where(F.col("name_constituent") == F.col(C)).select(P, F.lit(True).alias("name_and_email_agree")).distinct()
    lives_at = bridge.join(addresses.select(A).distinct(), A, "left_semi").select(C, A).distinct()
    at_name = evidence.where(F.col("name_constituent") != F.col(C)).join(
        lives_at.select(F.col(C).alias("name_constituent"), A), "name_constituent"
    )
    shared = at_name.join(lives_at, [C, A], "left_semi").groupBy(P).agg(F.min(C).alias("address_constituent"))

    out = base.join(by_email, P, "left").join(agree, P, "left").join(shared, P, "left")
    if contacts is None:
        out = out.withColumns({"at_home": F.lit(False), "home_constituent": F.lit(None).cast("bigint")})
    else:
        out = out.join(home_evidence(prospect_names, contacts, all_names, bridge, addresses), P, "left")
    agree_c, home_c = F.coalesce("name_and_email_agree", F.lit(False)), F.col("home_constituent")
    email, name, shared_c = F.col("email_constituent"), F.col("name_constituent"), F.col("address_constituent")
    # Level and match of the first rule that holds.
    rules = [
        (agree_c, "name_and_email", name),
        (home_c.isNotNull(), "name_and_home", home_c),
        (shared_c.isNotNull(), "email_and_shared_address", shared_c),
        (F.col("email_constituents") == 1, "email", email),
        (F.col("email_constituents") > 1, "ambiguous_email", None),
        (F.coalesce("at_home", F.lit(False)), "ambiguous_home", None),
        (name.isNotNull(), "name", name),
        (F.col("name_candidates") > 1, "ambiguous_name", None),
        (F.lit(True), "none", None),
    ]
    level, matched = F, F
    for holds, label, constituent in rules:
        level = level.when(holds, F.lit(label))
        matched = matched.when(holds, F.lit(None).cast("bigint") if constituent is None else constituent)
    return out.select(
        P,
        matched.alias("ConstituentSK"),
        level.alias("match_level"),
        F.coalesce("email_constituents", F.lit(0)).cast("bigint").alias("email_constituents"),
        "name_candidates",
        agree_c.alias("name_and_email_agree"),
        shared_c.isNotNull().alias("shared_address"),
    )


def prospect_constituent_match(spark: SparkSession, source_dir: str) -> DataFrame:
    """Link purchased prospects to existing constituents by email, name and home."""
    shared_folder(spark)
    return match_prospects(
        T.read(spark, source_dir, T.PROSPECTS),
        T.read(spark, source_dir, T.EMAILS),
        T.read(spark, source_dir, T.CONSTITUENTS),
        T.read(spark, source_dir, T.BRIDGE),
        T.read(spark, source_dir, T.ADDRESSES),
        T.read(spark, source_dir, T.PROSPECT_CONTACTS),
        T.read(spark, source_dir, T.FORMER_NAMES),
    )
