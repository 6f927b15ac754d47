"""Queries over the email-address dimension.

Addresses are compared after trimming surrounding white space and lower-casing.
One placeholder address can be shared by a large share of all rows, so every
grouping here is an aggregate that Spark combines on the map side before the
shuffle; no query gathers a group's rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.functions.text import email_domain, email_like, is_blank, normalise_lower
from lakeload.operators.skew import lookup_join
from lakeload.plans import tables as T
from lakeload.plans.matching import PLACEHOLDER_CONSTITUENT

NK = "EmailAddressNK"


def normalised_emails(emails: DataFrame) -> DataFrame:
    """Email rows with a non-empty normalised address in ``email_address``."""
    return emails.withColumn("email_address", normalise_lower(NK)).where(F.col("email_address").isNotNull())


def shared_addresses(emails: DataFrame) -> DataFrame:
    """Normalised addresses held by two or more email rows."""
    groups = normalised_emails(emails).groupBy("email_address").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("EmailAddressSK").alias("key_count"),
        F.count_distinct("ConstituentSK").alias("constituent_count"),
        F.count_distinct("ProspectID").alias("prospect_count"),
    )
    return groups.where(F.col("row_count") >= 2)


def email_shared_addresses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Email addresses shared by several email records."""
    return shared_addresses(T.read(spark, source_dir, T.EMAILS))


_NORMALISED_EMAILS_SQL = """
WITH norm AS (
    SELECT *, nullif(lower(trim(EmailAddressNK)), '') AS email_address FROM dim_email_address
)
"""

EMAIL_SHARED_ADDRESSES_SQL = _NORMALISED_EMAILS_SQL + """
SELECT email_address, count(*) AS row_count, count(DISTINCT EmailAddressSK) AS key_count,
       count(DISTINCT ConstituentSK) AS constituent_count, count(DISTINCT ProspectID) AS prospect_count
FROM norm WHERE email_address IS NOT NULL
GROUP BY email_address HAVING count(*) >= 2
"""


def domain_profile(emails: DataFrame) -> DataFrame:
    """Rows and distinct normalised addresses per email domain; no domain is one group."""
    return (
        normalised_emails(emails)
        .groupBy(email_domain("email_address").alias("email_domain"))
        .agg(F.count(F.lit(1)).alias("row_count"), F.count_distinct("email_address").alias("address_count"))
    )


def email_domain_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Email records and distinct addresses per email domain."""
    return domain_profile(T.read(spark, source_dir, T.EMAILS))


EMAIL_DOMAIN_PROFILE_SQL = _NORMALISED_EMAILS_SQL + """
SELECT CASE WHEN contains(email_address, '@') AND split_part(email_address, '@', -1) <> ''
            THEN split_part(email_address, '@', -1) END AS email_domain,
       count(*) AS row_count, count(DISTINCT email_address) AS address_count
FROM norm WHERE email_address IS NOT NULL
GROUP BY 1
"""


def segment_status_counts(emails: DataFrame) -> DataFrame:
    """Rows per stored (Segment, EmailStatus), with prospect links and blank addresses counted."""
    return emails.groupBy("Segment", "EmailStatus").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count("ProspectID").alias("with_prospect"),
        F.count_if(is_blank(NK)).alias("blank_address"),
    )


def email_segment_status_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Email records by segment and deliverability status."""
    return segment_status_counts(T.read(spark, source_dir, T.EMAILS))


EMAIL_SEGMENT_STATUS_COUNTS_SQL = """
SELECT Segment, EmailStatus, count(*) AS row_count, count(ProspectID) AS with_prospect,
       count(*) FILTER (WHERE EmailAddressNK IS NULL OR trim(EmailAddressNK) = '') AS blank_address
FROM dim_email_address GROUP BY Segment, EmailStatus
"""


# Email address checks, in report order: name and condition on the stored address.
def _hygiene_checks(c: F.Column) -> list[tuple[str, F.Column]]:
    present = c.isNotNull() & ~is_blank(c)
    return [
        ("null", c.isNull()),
        ("blank", c.isNotNull() & is_blank(c)),
        ("edge_blanks", present & (c != F.regexp_replace(c, r"^\s+|\s+$", ""))),
        ("upper_case", present & (c != F.lower(c))),
        ("at_word", present & F.lower(c).contains(" at ") & ~c.contains("@")),
        ("email_shaped", email_like(c)),
        ("not_email_shaped", present & ~email_like(c)),
        ("too_long", F.length(c) > 254),
        ("non_ascii", c.rlike("[^\\x00-\\x7F]")),
    ]


def hygiene_profile(emails: DataFrame) -> DataFrame:
    """Rows failing or passing each address check, and their share of all rows, in one pass."""
    checks = _hygiene_checks(F.col(NK))
    wide = emails.agg(
        F.count(F.lit(1)).alias("_rows"), *[F.count_if(cond).alias(f"_c{i}") for i, (_, cond) in enumerate(checks)]
    )
    structs = [
        F.struct(F.lit(name).alias("check"), F.col(f"_c{i}").alias("row_count"), F.lit(i).alias("_order"))
        for i, (name, _) in enumerate(checks)
    ]
    return wide.select("_rows", F.inline(F.array(*structs))).select(
        "check",
        "row_count",
        F.when(F.col("_rows") > 0, F.col("row_count") / F.col("_rows")).otherwise(F.lit(0.0)).cast("double").alias("share"),
    )


def email_hygiene_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many stored email addresses are null, blank, padded, upper-case, spelled with "at", shaped
    like an address or not, too long for an address, or non-ASCII: the clean-up list before a campaign."""
    return hygiene_profile(T.read(spark, source_dir, T.EMAILS))


EMAIL_HYGIENE_PROFILE_SQL = """
WITH t AS (SELECT EmailAddressNK AS v FROM dim_email_address),
c AS (
    SELECT count(*) AS n,
           count(*) FILTER (WHERE v IS NULL) AS c_null,
           count(*) FILTER (WHERE v IS NOT NULL AND trim(v) = '') AS c_blank,
           count(*) FILTER (WHERE trim(v) <> '' AND v <> trim(v)) AS c_edge,
           count(*) FILTER (WHERE trim(v) <> '' AND v <> lower(v)) AS c_upper,
           count(*) FILTER (WHERE trim(v) <> '' AND contains(lower(v), ' at ') AND NOT contains(v, '@')) AS c_at,
           count(*) FILTER (WHERE regexp_matches(trim(v), '^[^@\\s]+@[^@\\s]+\\.[^@\\s]+$')) AS c_shaped,
           count(*) FILTER (WHERE trim(v) <> '' AND NOT regexp_matches(trim(v), '^[^@\\s]+@[^@\\s]+\\.[^@\\s]+$')) AS c_not,
           count(*) FILTER (WHERE length(v) > 254) AS c_long,
           count(*) FILTER (WHERE regexp_matches(v, '[^\\x00-\\x7F]')) AS c_ascii
    FROM t
)
SELECT check_name AS "check", row_count, CASE WHEN n > 0 THEN row_count / n ELSE 0.0 END::DOUBLE AS share
FROM c, (VALUES
    ('null', 1), ('blank', 2), ('edge_blanks', 3), ('upper_case', 4), ('at_word', 5),
    ('email_shaped', 6), ('not_email_shaped', 7), ('too_long', 8), ('non_ascii', 9)) AS k(check_name, pos),
LATERAL (SELECT CASE pos WHEN 1 THEN c_null WHEN 2 THEN c_blank WHEN 3 THEN c_edge WHEN 4 THEN c_upper
                         WHEN 5 THEN c_at WHEN 6 THEN c_shaped WHEN 7 THEN c_not WHEN 8 THEN c_long
                         ELSE c_ascii END AS row_count)
"""


# Stands for a missing address on many records.
NO_EMAIL = "noemail@unknown.invalid"
# Statuses that forbid mailing, lower case.
BLOCKING = ("unsubscribed", "bounced")


def campaign_list(emails: DataFrame, constituents: DataFrame) -> DataFrame:
    """One row per address that may be mailed, with the first of the constituents behind it.

    An opt-out or a bounce on any record removes the address, however it is spelled there.
    """
    address = F.replace(normalise_lower("EmailAddressNK"), F.lit(" at "), F.lit("@"))
    blocked = F.coalesce(normalise_lower("EmailStatus").isin(*BLOCKING), F.lit(False))
    rows = emails.select(address.alias("email_address"), "ConstituentSK", blocked.alias("blocked"))
    rows = rows.where(F.col("email_address").rlike(r"^[^@\s]+@[^@\s]+$") & (F.col("email_address") != NO_EMAIL))
    known = constituents.where(F.col("ConstituentSK") != PLACEHOLDER_CONSTITUENT).select("ConstituentSK", F.struct("ConstituentSK", "FullName").alias("person"))
    people = lookup_join(rows, known, "ConstituentSK", "left").groupBy("email_address").agg(
        F.max("blocked").alias("blocked"), F.min("person").alias("person"), F.count_distinct("person.ConstituentSK").alias("constituent_count")
    )
    return people.where("NOT blocked").select("email_address", "person.ConstituentSK", "person.FullName", "constituent_count")


def email_campaign_list(spark: SparkSession, source_dir: str) -> DataFrame:
    """The addresses that an email campaign may use."""
    return campaign_list(T.read(spark, source_dir, T.EMAILS), T.read(spark, source_dir, T.CONSTITUENTS))


EMAIL_CAMPAIGN_LIST_SQL = r"""
WITH e AS (
  SELECT replace(lower(regexp_replace(EmailAddressNK, '^\s+|\s+$', '', 'g')), ' at ', '@') AS email_address, ConstituentSK AS k,
    coalesce(lower(trim(EmailStatus)) IN ('unsubscribed', 'bounced'), false) AS blocked
  FROM dim_email_address)
SELECT email_address, min(c.ConstituentSK) AS ConstituentSK, arg_min(struct_pack(n := c.FullName), c.ConstituentSK).n AS FullName,
  count(DISTINCT c.ConstituentSK) AS constituent_count
FROM e LEFT JOIN dim_constituent c ON c.ConstituentSK = e.k AND e.k <> 1
WHERE regexp_full_match(email_address, '[^@\s]+@[^@\s]+') AND email_address <> 'noemail@unknown.invalid'
GROUP BY email_address HAVING NOT bool_or(blocked)
"""
