"""Data masking functions for displaying sensitive values without exposing them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat, length, lit, right, substring_index, when

MASK = "XXXXX"


def mask_email(email: Column) -> Column:
    """Mask everything before the last '@', or the whole value if it has none. Preserves nulls."""
    domain = substring_index(email, "@", -1)
    masked = when(email.contains("@"), concat(lit(f"{MASK}@"), domain))
    return masked.when(email.isNotNull(), MASK)


def mask_all_but_last_four(text: Column) -> Column:
    """Mask all but the last four characters.

    Values of four characters or fewer are fully masked. Nulls are preserved.
    """
    masked = when(length(text) > 4, concat(lit(MASK), right(text, lit(4))))
    return masked.when(text.isNotNull(), MASK)


def mask_as_null(value: Column) -> Column:
    """Replace the value with a null of the same data type."""
    return when(lit(False), value)
