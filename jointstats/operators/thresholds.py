"""Aggregation and generalisation that enforce a minimum number of people per group."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    isnull,
    lit,
    spark_partition_id,
    struct,
    when,
)

from jointstats.functions.logic import all_of
from jointstats.operators.rows import column_named
from jointstats.runtime import materialize


def threshold_aggregate(
    df: DataFrame,
    group_cols: Sequence[str],
    aggregates: Mapping[str, Column],
    min_units: Mapping[str, int],
) -> DataFrame:
    """Aggregate and keep the groups with enough distinct non-null values in every unit column.

    Distinct counts are exact. They shuffle on both the group and the unit, so a skewed group is
    still spread across all tasks.
    """
    meets_threshold = all_of(
        count_distinct(unit_col) >= minimum for unit_col, minimum in min_units.items()
    )
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    grouped_df = df.groupBy(*group_cols).agg(
        *agg_exprs, meets_threshold.alias("_large_enough")
    )
    return suppress_small_groups(
        grouped_df, col("_large_enough"), [*group_cols, *aggregates]
    )


def suppress_small_groups(
    groups_df: DataFrame, meets_threshold: Column, columns: Sequence[str]
) -> DataFrame:
    """Return `columns` for the groups that meet the threshold, blocking predicate pushdown.

    Spark could otherwise push a downstream filter below this one, where a filter that raises an
    error could leak a small group's values. Spark does not push predicates past a condition that
    it considers non-deterministic.
    """
    pushdown_barrier = when(spark_partition_id() >= 0, meets_threshold)
    return (
        groups_df.where(pushdown_barrier)
        .select(*map(column_named, columns))
        .alias("released")
    )


def generalise(
    df: DataFrame, hierarchy: Sequence[str], unit_col: str, min_units: int
) -> DataFrame:
    """Null out the finest `hierarchy` columns until each row's group has `min_units` distinct units.

    The hierarchy is ordered from coarse to fine. Levels are tried from the finest up, each over the
    rows not yet assigned to a finer group. `level` names a row's finest remaining column and is
    null if none remains. Null is treated as a regular grouping value.
    """
    result_df = df.withColumn("_depth", lit(None).cast("int"))
    for depth in range(len(hierarchy), 0, -1):
        result_df = result_df.withColumn("_group", struct(*hierarchy[:depth]))
        unassigned_df = result_df.where(isnull("_depth"))
        large_groups_df = threshold_aggregate(
            unassigned_df, ["_group"], {}, {unit_col: min_units}
        )
        # Materializing lets Spark broadcast the groups if they are few, and split skewed join
        # partitions otherwise.
        large_groups_df = materialize(large_groups_df).withColumn(
            "_settles", lit(depth)
        )
        result_df = result_df.join(large_groups_df, "_group", "left")
        result_df = result_df.withColumn("_depth", coalesce("_depth", "_settles")).drop(
            "_settles"
        )
    generalised_cols = {
        name: when(col("_depth") > index, col(name))
        for index, name in enumerate(hierarchy)
    }
    level = coalesce(
        *[when(col("_depth") == n, name) for n, name in enumerate(hierarchy, 1)]
    )
    return result_df.withColumns(generalised_cols).select(
        *df.columns, level.alias("level")
    )
