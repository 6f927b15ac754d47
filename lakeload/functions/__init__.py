"""Column expressions shared by the loads and the analytic queries."""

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

__all__ = [
    "email_domain",
    "email_like",
    "is_blank",
    "normalise_lower",
    "normalise_upper",
    "postal_shape",
    "strip_blanks",
    "value_as_text",
]
