"""Differentially private counts, sums and means.

Each privacy unit's contribution is bounded (Wilson et al., "Differentially Private SQL with Bounded
User Contribution", 2020) and Laplace noise is scaled to that bound (Dwork et al., "Calibrating
Noise to Sensitivity in Private Data Analysis", 2006). Epsilon accumulates across repeated releases.
"""

from __future__ import annotations

import logging
import math
import secrets
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    desc,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    row_number,
    struct,
    to_json,
    when,
    zeroifnull,
)

from jointstats.functions.draws import laplace_noise
from jointstats.operators.rows import union_all
from jointstats.runtime import materialize

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class BoundedValue:
    """A column to sum, with the clamping bounds for each privacy unit's per-group total."""

    column: str
    low: float
    high: float

    def __post_init__(self) -> None:
        if not -math.inf < self.low < self.high < math.inf:
            raise ValueError("the bounds must be finite, with low below high")


@dataclass(frozen=True)
class PrivacyParams:
    """Privacy parameters for a single release.

    A privacy unit contributes to at most `max_groups` groups. A known `seed` voids the privacy
    guarantee, so set it only in tests.
    """

    epsilon: float
    max_groups: int = 1
    seed: int | None = None

    def __post_init__(self) -> None:
        if not 0 < self.epsilon < math.inf or self.max_groups < 1:
            raise ValueError("epsilon and max_groups must be positive and finite")


class Release(NamedTuple):
    """Noisy statistics and the privacy loss incurred by publishing them."""

    rows: DataFrame
    epsilon: float
    delta: float


def dp_aggregate(
    df: DataFrame,
    unit_col: str,
    public_groups_df: DataFrame,
    privacy: PrivacyParams,
    value: BoundedValue | None = None,
) -> Release:
    """Bound each privacy unit's contributions, then compute `noisy_totals`.

    A unit may have any number of input rows. It contributes to the `privacy.max_groups` public
    groups in which it has the most rows, with ties broken by ascending group key.
    """
    group_cols = public_groups_df.columns
    sum_exprs = [F.sum(value.column).alias(value.column)] if value else []
    rank_window = Window.partitionBy(unit_col).orderBy(desc("_rows"), *group_cols)
    contributions_df = (
        df.join(public_groups_df, group_cols, "left_semi")
        .groupBy(unit_col, *group_cols)
        .agg(count("*").alias("_rows"), *sum_exprs)
        .withColumn("_place", row_number().over(rank_window))
        .where(col("_place") <= privacy.max_groups)
    )
    return noisy_totals(contributions_df, public_groups_df, privacy, value)


def noisy_totals(
    contributions_df: DataFrame,
    public_groups_df: DataFrame,
    privacy: PrivacyParams,
    value: BoundedValue | None = None,
) -> Release:
    """Release a `noisy_count` of privacy units for every public group, including empty groups.

    If `value` is given, also release `noisy_sum` and `noisy_mean`, splitting epsilon equally
    between the count and the sum. `contributions_df` must have one row per unit and group, and at
    most `privacy.max_groups` groups per unit.
    """
    group_cols = public_groups_df.columns
    scale = privacy.max_groups * (2 if value else 1) / privacy.epsilon
    secret = _get_noise_secret(privacy)
    combined_df = union_all(
        [contributions_df, public_groups_df.withColumn("_public", lit(True))]
    )
    exact_aggs = {"noisy_count": count_if(isnull("_public"))}
    scales = {"noisy_count": scale}
    if value:
        clamped = least(greatest(value.column, lit(value.low)), lit(value.high))
        exact_aggs["noisy_sum"] = zeroifnull(
            F.sum(when(isnotnull(value.column), clamped))
        )
        scales["noisy_sum"] = scale * max(abs(value.low), abs(value.high))
    totals_df = (
        combined_df.groupBy(*group_cols)
        .agg(
            bool_or("_public").alias("_public"),
            *[exact_aggs[name].alias(name) for name in exact_aggs],
        )
        .where("_public")
    )
    noisy_df = totals_df.select(
        *group_cols,
        *[_with_noise(name, group_cols, scales[name], secret) for name in exact_aggs],
    )
    if value:
        mean = when(col("noisy_count") >= 1, col("noisy_sum") / col("noisy_count"))
        noisy_df = noisy_df.withColumn("noisy_mean", mean)
    return _materialise_release(noisy_df, privacy.epsilon, 0.0)


def noisy_large_groups(
    contributions_df: DataFrame,
    group_cols: Sequence[str],
    privacy: PrivacyParams,
    min_count: float,
) -> Release:
    """Release the groups whose `noisy_count` is at least `min_count`, for private group keys.

    Delta bounds the probability of publishing a group that exists only because of a single unit.
    """
    if min_count < 1:
        raise ValueError("min_count must be at least 1")
    scale = privacy.max_groups / privacy.epsilon
    counts_df = contributions_df.groupBy(*group_cols).agg(
        count("*").alias("noisy_count")
    )
    noisy_df = counts_df.select(
        *group_cols,
        _with_noise("noisy_count", group_cols, scale, _get_noise_secret(privacy)),
    )
    delta = privacy.max_groups * math.exp((1 - min_count) / scale) / 2
    return _materialise_release(
        noisy_df.where(col("noisy_count") >= min_count), privacy.epsilon, delta
    )


def _get_noise_secret(privacy: PrivacyParams) -> str:
    return secrets.token_hex(32) if privacy.seed is None else str(privacy.seed)


def _with_noise(
    statistic: str, group_cols: Sequence[str], scale: float, secret: str
) -> Column:
    """Add Laplace noise derived from the secret and group key, so task retries cannot resample it."""
    noise = laplace_noise(to_json(struct(*group_cols)), scale, statistic, secret)
    return (col(statistic) + noise).alias(statistic)


def _materialise_release(noisy_df: DataFrame, epsilon: float, delta: float) -> Release:
    """Materialise the result so its lineage exposes neither the true values nor the secret."""
    release = Release(materialize(noisy_df), epsilon, delta)
    logger.info("noisy release spent epsilon %g and delta %g", epsilon, delta)
    return release
