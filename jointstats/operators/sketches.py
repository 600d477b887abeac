"""Cardinality estimation with HyperLogLog (HLL) sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    least,
    lit,
    sequence,
    spark_partition_id,
    when,
)

from jointstats.operators.rows import union_with_label

# 2 ** 16 registers: at most 64 KB per sketch, with a standard error of 0.4%.
REGISTER_BITS = 16

_MERGE_TASKS = 256


def build_set_sketch(df: DataFrame, column: str) -> DataFrame:
    """Return one row whose `summary` is an HLL sketch of the column's distinct non-null values.

    Partial sketches are merged in two stages, so no task reads one from every input partition.
    """
    partials_df = df.groupBy((spark_partition_id() % _MERGE_TASKS).alias("task")).agg(
        hll_sketch_agg(column, REGISTER_BITS).alias("summary")
    )
    return partials_df.agg(hll_union_agg("summary").alias("summary"))


def estimate_overlap(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Estimate the `left`, `right`, `union` and `shared` cardinalities from two sets' sketches."""
    sketches_df = union_with_label({"left": left_df, "right": right_df}, "side")
    size = hll_sketch_estimate("summary")
    sizes_df = sketches_df.agg(
        F.max(when(col("side") == "left", size)).alias("left"),
        F.max(when(col("side") == "right", size)).alias("right"),
        hll_sketch_estimate(hll_union_agg(when(size > 0, col("summary")))).alias(
            "union"
        ),
    )
    size_sum = col("left") + col("right")
    union_size = least(greatest("union", "left", "right"), size_sum)
    return sizes_df.select(
        "left",
        "right",
        union_size.alias("union"),
        (size_sum - union_size).alias("shared"),
    )


def rolling_reach(
    df: DataFrame, day_col: str, entity_col: str, window_days: int
) -> DataFrame:
    """Return the row count (`rows`) and approximate distinct entity counts for each day with data.

    `daily` covers the day itself and `trailing` the `window_days` calendar days ending on it. The
    input is scanned once; only the daily sketches are replicated to the windows that include them.
    """
    daily_df = df.groupBy(
        day_col, (spark_partition_id() % _MERGE_TASKS).alias("task")
    ).agg(
        count("*").alias("rows"),
        hll_sketch_agg(entity_col, REGISTER_BITS).alias("summary"),
    )
    exploded_df = daily_df.withColumn(
        "age", explode(sequence(lit(0), lit(window_days - 1)))
    )
    is_same_day = col("age") == 0
    reach_df = exploded_df.groupBy(date_add(day_col, "age").alias(day_col)).agg(
        F.sum(when(is_same_day, col("rows"))).alias("rows"),
        hll_sketch_estimate(hll_union_agg(when(is_same_day, col("summary")))).alias(
            "daily"
        ),
        hll_sketch_estimate(hll_union_agg("summary")).alias("trailing"),
    )
    return reach_df.where(isnotnull("rows")).withColumn(
        "trailing", greatest("daily", "trailing")
    )
