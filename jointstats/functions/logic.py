"""Helpers for combining boolean conditions and generating rows."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping
from functools import reduce
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, inline, lit, struct


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR. An empty iterable evaluates to false."""
    return reduce(operator.or_, conditions, lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND. An empty iterable evaluates to true."""
    return reduce(operator.and_, conditions, lit(True))


def is_true(condition: Column | str) -> Column:
    """Evaluate a condition, treating null as false."""
    return coalesce(condition, lit(False))


def is_finite(number: Column) -> Column:
    """Return whether a value is finite: not null, NaN or infinite."""
    return is_true(F.abs(number) < float("inf"))


def explode_records(records: Iterable[Mapping[str, Any]]) -> Column:
    """Explode each input row into one row per record. Record values may be columns or literals."""
    rows = [
        struct([lit(value).alias(name) for name, value in row.items()])
        for row in records
    ]
    return inline(array(rows))
