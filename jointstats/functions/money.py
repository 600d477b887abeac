"""Aggregation of monetary amounts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, rint, when

# Above this amount, a double cannot represent every integer number of cents exactly.
_MAX_EXACT_AMOUNT = 2**53 / 100


def money_sum(amount: Column | str) -> Column:
    """Sum the non-null amounts, returning null if there are none.

    A plain sum of doubles has rounding errors that depend on row order. To avoid this, whole cents
    are summed as integer values, which is exact. Any remainder, such as a fractional cent or an
    infinity, is summed separately so that it is not lost to rounding.
    """
    amount = col(amount) if isinstance(amount, str) else amount
    cents = when(F.abs(amount) < _MAX_EXACT_AMOUNT, rint(amount * 100)).otherwise(0.0)
    return F.sum(cents) / 100 + F.sum(amount - cents / 100)
