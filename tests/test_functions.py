"""Text expressions on awkward values."""

import pytest
from pyspark.sql import functions as F

from lakeload.functions.text import (
    email_domain,
    email_like,
    is_blank,
    normalise_lower,
    normalise_upper,
    postal_shape,
    strip_blanks,
    value_as_text,
)


def _one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("r")).collect()[0]["r"]


@pytest.mark.parametrize(
    "value, expected",
    [
        ("a@b.co", True),
        ("  a@b.co \t", True),
        ("Ünïcödé@exämple.de", True),
        ("a@b..c", True),
        ("a@@b.co", False),
        ("a@b", False),
        ("@b.co", False),
        ("a@.co", False),
        ("a@b.", False),
        ("a b@c.de", False),
        ("a at b.com", False),
        ("", False),
        (None, False),
    ],
)
def test_email_like(spark, value, expected):
    assert _one(spark, email_like, value) is expected


@pytest.mark.parametrize(
    "value, expected",
    [("02134-1234", "99999-9999"), ("K1A 0B1", "A9A 9A9"), ("é1", "A9"), ("", ""), (None, None), (" 123 ", " 999 ")],
)
def test_postal_shape(spark, value, expected):
    assert _one(spark, postal_shape, value) == expected


@pytest.mark.parametrize(
    "value, upper, lower",
    [("  Foo Bar ", "FOO BAR", "foo bar"), ("   ", None, None), ("", None, None), (None, None, None), ("straße", "STRASSE", "straße")],
)
def test_normalise(spark, value, upper, lower):
    assert _one(spark, normalise_upper, value) == upper
    assert _one(spark, normalise_lower, value) == lower


def test_normalise_can_keep_empty(spark):
    assert _one(spark, lambda c: normalise_upper(c, empty_as_null=False), "  ") == ""


@pytest.mark.parametrize("value, expected", [("a@b@c.org", "c.org"), ("abc", None), ("abc@", None), ("x@y", "y")])
def test_email_domain(spark, value, expected):
    assert _one(spark, email_domain, value) == expected


def test_blank_and_strip(spark):
    assert _one(spark, is_blank, " \t ") is True
    assert _one(spark, is_blank, None) is True
    assert _one(spark, is_blank, " x ") is False
    assert _one(spark, strip_blanks, "\t x y \n") == "x y"


@pytest.mark.parametrize("value, dtype, expected", [(-12, "int", "-12"), (True, "boolean", "true"), ("Ab ", "string", "Ab ")])
def test_value_as_text(spark, value, dtype, expected):
    assert _one(spark, value_as_text, value, dtype) == expected
