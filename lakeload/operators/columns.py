"""Column selection: an ordered allow-list or a deny-list.

Both are plain projections, so Catalyst prunes the columns that are not kept
into the scan itself: a JDBC source never fetches them and a Parquet source
never decodes them.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame


class MissingColumnError(ValueError):
    """A load names a column that its source table does not have."""

    def __init__(self, table: str, missing: Sequence[str], role: str):
        self.table = table
        self.missing = tuple(missing)
        self.role = role
        super().__init__(f"{table}: {role} column(s) not in the source: {', '.join(self.missing)}")


def resolve_names(columns: Iterable[str], names: Iterable[str]) -> dict[str, str | None]:
    """Map each requested name to the source column it matches, ignoring case; None when absent."""
    by_lower = {c.lower(): c for c in columns}
    return {n: by_lower.get(n.lower()) for n in names}


def keep_columns(df: DataFrame, names: Sequence[str], table: str = "table") -> DataFrame:
    """Keep exactly ``names``, in that order, under the spelling given; duplicates rows stay.

    Raises :class:`MissingColumnError` when a name matches no column.
    """
    resolved = resolve_names(df.columns, names)
    missing = [n for n, c in resolved.items() if c is None]
    if missing:
        raise MissingColumnError(table, missing, "keep")
    return df.select(*[df[resolved[n]].alias(n) for n in names])


def drop_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Remove the named columns, ignoring case whatever the session's setting; a name that matches nothing is ignored."""
    present = [c for c in resolve_names(df.columns, names).values() if c is not None]
    return df.drop(*present) if present else df
