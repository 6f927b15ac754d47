"""Pseudonyms: keys replaced by a keyed hash, so that tables still join while nobody without the secret finds a key.

A plain hash of a number is no protection, since all numbers can be tried. These are HMAC-SHA256 values, built from
Spark's own hash function. They hide which key a row has, not how often it occurs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.operators.columns import MissingColumnError, resolve_names

# Bytes that a secret must have at least; shorter ones could be guessed.
MIN_SECRET_BYTES = 16

# Hex digits kept of each hash: 128 bits, so that two of 10^12 keys meet with a probability below 10^-14.
PSEUDONYM_LENGTH = 32

# The block size of SHA-256 in bytes.
_BLOCK = 64


def _padded_keys(spark: SparkSession, secret: str | bytes) -> tuple[Column, Column]:
    """The inner and outer key of HMAC. They are scalar subqueries, so no plan, log or ``explain`` shows the secret."""
    key = secret.encode() if isinstance(secret, str) else bytes(secret)
    if len(key) < MIN_SECRET_BYTES:
        raise ValueError(f"the secret must have at least {MIN_SECRET_BYTES} bytes")
    if len(key) > _BLOCK:
        key = hashlib.sha256(key).digest()
    key = key.ljust(_BLOCK, b"\0")
    pads = (bytearray(b ^ 0x36 for b in key), bytearray(b ^ 0x5C for b in key))
    keys = spark.createDataFrame([pads], "inner_key binary, outer_key binary").coalesce(1)
    return keys.select("inner_key").scalar(), keys.select("outer_key").scalar()


def pseudonymise(df: DataFrame, kinds: Mapping[str, str], secret: str | bytes, table: str = "table") -> DataFrame:
    """Replace each column of ``kinds`` by pseudonyms, as strings in the same place and under the spelling given.

    ``kinds`` maps a column to what its keys name. Equal keys of one kind get equal pseudonyms in every table; equal
    numbers of two kinds do not. Null stays null. A column that the table lacks raises :class:`MissingColumnError`,
    so a renamed key can't go out in clear.

    Rows are dealt and sorted by their pseudonyms: in the order of the source, a row's place would give its key away.
    """
    if not kinds:
        return df
    resolved = resolve_names(df.columns, kinds)
    missing = [n for n, c in resolved.items() if c is None]
    if missing:
        raise MissingColumnError(table, missing, "pseudonym")
    inner, outer = _padded_keys(df.sparkSession, secret)

    def pseudonym(name: str) -> Column:
        message = F.concat(F.lit(f"{kinds[name]}:"), df[resolved[name]].cast("string")).cast("binary")
        digest = F.unhex(F.sha2(F.concat(inner, message), 256))
        return F.substring(F.sha2(F.concat(outer, digest), 256), 1, PSEUDONYM_LENGTH).alias(name)

    by_source = {c: n for n, c in resolved.items()}
    hidden = df.select(*[pseudonym(by_source[c]) if c in by_source else df[c] for c in df.columns])
    keys = [F.col(n) for n in kinds]
    # A rebalancing shuffle, unlike a plain one, lets adaptive execution split the rows of a very frequent key.
    return hidden.hint("rebalance", *keys).sortWithinPartitions(*keys)
