"""Quota alerts and budget allocation over ordered rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    greatest,
    isnotnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from jointstats.operators.joins import find_hot_keys, salted_lookup_join
from jointstats.operators.ordering import (
    RANGE_ID_COLUMN,
    running_max,
    running_sum,
    assign_range_partitions,
)
from jointstats.operators.rows import union_all
from jointstats.runtime import MaterializeFn, materialize, scratch_tables

# Costs are summed as fixed-point integers so that totals do not depend on partition boundaries.
_FIXED_POINT_SCALE = 1e12
_AMOUNT_TYPE = "decimal(30, 0)"


def quota_alerts(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    amount_col: str,
    quota: int,
    alert_percents: Sequence[int],
) -> DataFrame:
    """Return the rows at which a key's running total first reaches each percentage of `quota`.

    `amount_col` must hold non-negative integers. A row is emitted once per `alert_percent` it
    triggers, with `used` holding the running total including that row.
    """
    totals = running_sum(
        assign_range_partitions(df, keys, order), keys, order, amount_col, "used"
    )
    thresholds = [
        struct(
            lit(percent).alias("percent"),
            lit(-(-quota * percent // 100)).alias("level"),
        )
        for percent in alert_percents
    ]
    used = col("used")
    prev_used = col("used") - col(amount_col)
    crossed = F.filter(
        array(thresholds),
        lambda threshold: (prev_used < threshold.level) & (threshold.level <= used),
    )
    return totals.withColumn("alert_percent", explode(crossed.percent)).drop(
        RANGE_ID_COLUMN
    )


def grant_within_budget(
    requests: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    cost_col: str,
    budget: float,
) -> DataFrame:
    """Greedily grant each key's requests in `order` if their cost is positive and fits the budget.

    A rejected request consumes no budget, so a later, cheaper one can still be granted. Adds
    `granted` and `spent`, the key's cumulative spend after the request. The `order` columns must be
    non-null and uniquely identify a request. Costs have a precision of twelve decimal places.
    """
    partitioned_df = assign_range_partitions(requests, keys, order)
    scaled_budget = lit(budget * _FIXED_POINT_SCALE).cast(_AMOUNT_TYPE)
    pending_df = partitioned_df.where(
        (col(cost_col) > 0) & (col(cost_col) <= budget)
    ).select(
        struct(*keys).alias("key"),
        struct(*order).alias("turn"),
        RANGE_ID_COLUMN,
        greatest(col(cost_col) * _FIXED_POINT_SCALE, lit(1.0))
        .cast(_AMOUNT_TYPE)
        .alias("cost"),
        scaled_budget.alias("left"),
    )
    with scratch_tables(requests.sparkSession) as materialize_temp:
        spent = ((scaled_budget - col("left")) / _FIXED_POINT_SCALE).alias("spent")
        grants_df = materialize(
            _resolve_grants(pending_df, materialize_temp).select("turn.*", spent)
        )
    decisions_df = partitioned_df.join(grants_df, list(order), "left").withColumn(
        "granted", isnotnull("spent")
    )
    cumulative_df = running_max(decisions_df, keys, order, "spent", "spent")
    return cumulative_df.select(
        *requests.columns, "granted", zeroifnull("spent").alias("spent")
    )


def _resolve_grants(
    pending_df: DataFrame, materialize_temp: MaterializeFn
) -> DataFrame:
    """Return each granted request's sort key (`turn`) and the budget remaining after it (`left`).

    Each decision depends on all earlier ones, but a running sum can resolve many speculatively.
    Each pass predicts that requests costing at most half the remaining budget are granted and the
    rest are rejected. This holds until the first misprediction (`surprise`): a cheap request that
    does not fit or an expensive one that does. Either way, less than half the budget then remains,
    so the number of passes is bounded by log2(budget / minimum cost).
    """
    is_cheap = 2 * col("cost") <= col("left")
    balance_if_granted = (
        col("left") - col("total") - col("cost") + col("supposed")
    ).cast(_AMOUNT_TYPE)
    granted_dfs = []
    hot_keys = find_hot_keys(pending_df, "key")
    while True:
        predicted_df = pending_df.withColumn(
            "supposed", when(is_cheap, col("cost")).otherwise(0)
        )
        totals_df = running_sum(predicted_df, ["key"], ["turn"], "supposed", "total")
        balances_df = materialize_temp(
            totals_df.select(*pending_df.columns, balance_if_granted.alias("after"))
        )
        fits_budget = col("after") >= 0
        remaining = when(fits_budget, col("after")).otherwise(
            col("after") + col("cost")
        )
        first_misprediction = F.min(
            struct("turn", remaining.cast(_AMOUNT_TYPE).alias("left"))
        ).alias("surprise")
        mispredictions_df = materialize_temp(
            balances_df.where(is_cheap != fits_budget)
            .groupBy("key")
            .agg(first_misprediction)
        )

        joined_df = salted_lookup_join(
            balances_df, mispredictions_df, "key", "left", hot_keys
        )
        after_misprediction = isnotnull("surprise") & (
            col("turn") > col("surprise.turn")
        )
        granted_dfs.append(
            joined_df.where(~after_misprediction & fits_budget).select(
                "turn", col("after").alias("left")
            )
        )
        unresolved_df = joined_df.where(
            after_misprediction & (col("cost") <= col("surprise.left"))
        )
        pending_df = materialize_temp(
            unresolved_df.select(
                "key", "turn", RANGE_ID_COLUMN, "cost", "surprise.left"
            )
        )
        if pending_df.isEmpty():
            return union_all(granted_dfs)
