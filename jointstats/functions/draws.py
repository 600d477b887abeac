"""Deterministic, hash-based pseudorandom values.

`rand(seed)` depends on partitioning and can change when a task is retried. These values depend only
on a seed, a tag identifying the random stream, and the row key, so they are reproducible. Values
generated with different tags are independent.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    conv,
    date_add,
    lit,
    log1p,
    regexp_replace,
    sha2,
    signum,
    substring,
)

from jointstats.functions.hidden import secret_literal


def seeded_digest(key: Column, tag: str, seed: int) -> Column:
    """Return the SHA-256 hex digest of the string `<seed>|<tag>|<key>`."""
    return sha2(concat(lit(f"{seed}|{tag}|"), key.cast("string")), 256)


def seeded_index(key: Column, size: int, tag: str, seed: int) -> Column:
    """Return a uniformly distributed integer in `[0, size)`."""
    return (_hex_prefix_to_long(seeded_digest(key, tag, seed), 15) % size).cast("int")


def synthetic_choice(key: Column, values: Sequence[Any], tag: str, seed: int) -> Column:
    """Sample one of `values` uniformly."""
    return lit(list(values))[seeded_index(key, len(values), tag, seed)]


def synthetic_date(key: Column, start: date, end: date, tag: str, seed: int) -> Column:
    """Sample a date uniformly between `start` and `end`, inclusive."""
    return date_add(lit(start), seeded_index(key, (end - start).days + 1, tag, seed))


def row_uuid(key: Column, tag: str, seed: int) -> Column:
    """Generate a lowercase id in UUID v4 format with 120 pseudorandom bits."""
    pattern = r"^(.{8})(.{4})(.{3})(.{3})(.{12}).*"
    return regexp_replace(seeded_digest(key, tag, seed), pattern, "$1-$2-4$3-8$4-$5")


def laplace_noise(key: Column, scale: float, tag: str, secret: str) -> Column:
    """Generate zero-mean Laplace noise that cannot be predicted without `secret`."""
    digest = sha2(concat(lit(f"{tag}|"), key, lit("|"), secret_literal(secret)), 256)
    centred_uniform = (_hex_prefix_to_long(digest, 13) + 0.5) / 16**13 - 0.5
    return -scale * signum(centred_uniform) * log1p(-2 * F.abs(centred_uniform))


def _hex_prefix_to_long(digest: Column, hex_digits: int) -> Column:
    return conv(substring(digest, 1, hex_digits), 16, 10).cast("long")
