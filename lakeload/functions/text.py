"""Text cleaning and classification as Spark column expressions.

Every function returns a :class:`~pyspark.sql.Column` built from Spark's own SQL
functions, so the work stays in the JVM inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing white space (space, tab, line breaks, form feed).
_EDGE_SPACE = r"^\s+|\s+$"
# An email-shaped value: one @ with text before it, and a dot inside the text after it.
_EMAIL_SHAPE = r"^[^@\s]+@[^@\s]+\.[^@\s]+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_blanks(c: Column | str) -> Column:
    """Remove leading and trailing white space; null stays null."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def is_blank(c: Column | str) -> Column:
    """True when the value is null or holds only white space."""
    col = _col(c)
    return col.isNull() | (strip_blanks(col) == F.lit(""))


def normalise_upper(c: Column | str, empty_as_null: bool = True) -> Column:
    """Trim surrounding white space and upper-case; empty becomes null unless told otherwise."""
    v = F.upper(strip_blanks(c))
    return F.when(v != F.lit(""), v) if empty_as_null else v


def normalise_lower(c: Column | str, empty_as_null: bool = True) -> Column:
    """Trim surrounding white space and lower-case; empty becomes null unless told otherwise."""
    v = F.lower(strip_blanks(c))
    return F.when(v != F.lit(""), v) if empty_as_null else v


def email_like(c: Column | str) -> Column:
    """True when the trimmed value is shaped like an email address, false otherwise or for null.

    The shape is: exactly one ``@``, at least one character before it, a dot after it
    with a character on both sides, and no white space anywhere.
    """
    return F.coalesce(strip_blanks(c).rlike(_EMAIL_SHAPE), F.lit(False))


def email_domain(normalised: Column | str) -> Column:
    """The text after the last ``@`` of an already normalised address; null when there is none."""
    col = _col(normalised)
    domain = F.substring_index(col, "@", -1)
    return F.when(col.contains("@") & (domain != F.lit("")), domain)


def postal_shape(c: Column | str) -> Column:
    """Replace each decimal digit by ``9`` and each letter by ``A``; keep every other character."""
    digits = F.regexp_replace(_col(c), "[0-9]", "9")
    return F.regexp_replace(digits, r"\p{L}", "A")


def value_as_text(c: Column | str) -> Column:
    """The stored value as text: strings unchanged, integers in plain digits, booleans as true/false."""
    return _col(c).cast("string")
