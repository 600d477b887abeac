"""Deterministic sampling with an exact sample size."""

from __future__ import annotations

import math
from bisect import bisect_left
from fractions import Fraction
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, count, lit, rpad, substring

from jointstats.functions.draws import seeded_digest

_DIGEST_DIGITS = 64

# Hex digits resolved per pass. A histogram has at most 16 ** 3 rows, regardless of input size.
_DIGITS_PER_PASS = 3


class Sample(NamedTuple):
    """The sampled rows, with the sample size and population size."""

    rows: DataFrame
    size: int
    population: int


def exact_sample(df: DataFrame, fraction: float, key: str, seed: int) -> Sample:
    """Sample exactly `floor(n * fraction)` rows, selecting the keys with the lowest seeded digests.

    The key must be unique and non-null. For the same seed, a smaller fraction gives a subset. The
    rows are neither sorted nor shuffled: digest prefix histograms locate the cutoff digest, in four
    passes for a trillion rows, and the sample is a filter on that cutoff.
    """
    if not 0 <= fraction <= 1:
        raise ValueError("fraction must lie between 0 and 1")
    digest = seeded_digest(col(key), "sample", seed)
    digests_df = df.select(digest.alias("digest"))
    buckets = _prefix_histogram(digests_df, "")
    population = sum(bucket.rows for bucket in buckets)
    size = math.floor(population * Fraction(str(fraction)))
    is_sampled = (
        digest <= _find_nth_smallest_digest(digests_df, buckets, size)
        if size
        else lit(False)
    )
    return Sample(df.where(is_sampled), size, population)


def _find_nth_smallest_digest(
    digests_df: DataFrame, buckets: list[Row], rank: int
) -> str:
    cumulative_counts = list(accumulate(bucket.rows for bucket in buckets))
    index = bisect_left(cumulative_counts, rank)
    bucket = buckets[index]
    if cumulative_counts[index] == rank:
        return bucket.highest
    if len(bucket.prefix) == _DIGEST_DIGITS:
        raise ValueError("the sampling key must be unique")
    preceding_count = cumulative_counts[index] - bucket.rows
    return _find_nth_smallest_digest(
        digests_df, _prefix_histogram(digests_df, bucket.prefix), rank - preceding_count
    )


def _prefix_histogram(digests_df: DataFrame, prefix: str) -> list[Row]:
    filtered_df = (
        digests_df.where(col("digest").startswith(prefix)) if prefix else digests_df
    )
    buckets = (
        filtered_df.groupBy(
            substring("digest", 1, len(prefix) + _DIGITS_PER_PASS).alias("prefix")
        )
        .agg(count("*").alias("rows"))
        .withColumn("highest", rpad("prefix", _DIGEST_DIGITS, "f"))
        .collect()
    )
    if any(bucket.prefix is None for bucket in buckets):
        raise ValueError("the sampling key must not be null")
    return sorted(buckets)
