"""Masking: replace sensitive columns by constant tokens.

A mask policy maps a column name to the token that replaces every value of that
column, nulls included. The masked column keeps its position, takes the policy's
spelling, and takes the token's type (a string), so masked and clear snapshots
of one table can differ in type.

Masking fails closed: a policy column that the table lacks raises instead of
being appended, so a renamed source column can never go out in clear beside a
masked dummy.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeload.operators.columns import MissingColumnError, resolve_names

# The three mask tokens the lake's consumers know: generic, email-shaped, and numeric-looking.
MASKED = "masked"
MASKED_EMAIL = "masked@masked.com"
MASKED_NUMBER = "-1"


def mask_requested(flag: object) -> bool:
    """Read a run's mask switch: only the string ``"true"`` (or the boolean True) masks.

    Any other value, ``"True"`` and ``"1"`` included, gives the clear load.
    """
    return flag is True or flag == "true"


def mask_columns(df: DataFrame, tokens: Mapping[str, str], table: str = "table") -> DataFrame:
    """Replace each policy column by its token in one projection, keeping column order."""
    resolved = resolve_names(df.columns, tokens)
    missing = [n for n, c in resolved.items() if c is None]
    if missing:
        raise MissingColumnError(table, missing, "mask")
    by_source = {c: n for n, c in resolved.items()}
    projection = []
    for name in df.columns:
        policy_name = by_source.get(name)
        if policy_name is None:
            projection.append(df[name])
        else:
            projection.append(F.lit(tokens[policy_name]).alias(policy_name))
    return df.select(*projection)


def apply_policy(df: DataFrame, tokens: Mapping[str, str], mask: object, table: str = "table") -> DataFrame:
    """The masked or the clear form of a table, chosen while the plan is built.

    Tables without a policy ignore the switch. The branch is taken on the Spark
    driver, not per row, because the masked and clear schemas differ.
    """
    if tokens and mask_requested(mask):
        return mask_columns(df, tokens, table)
    return df
