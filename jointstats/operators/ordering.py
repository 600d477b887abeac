"""Row numbers and running aggregates over ordered data too large for one task.

Spark processes each window partition in a single task. These operators instead range-partition the
rows into similarly sized ranges, compute within each range, and carry one value between ranges.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    greatest,
    isnotnull,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    zeroifnull,
)

from jointstats.functions.draws import seeded_digest
from jointstats.runtime import create_local_dataframe, materialize

RANGE_ID_COLUMN = "_range"


def with_global_row_number(
    df: DataFrame, order: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a 1-based global row number by `order`, which must have no ties."""
    numbered_df = materialize(
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumns(
            {
                RANGE_ID_COLUMN: spark_partition_id(),
                output_col: monotonically_increasing_id(),
            }
        )
    )
    # Collects one row per shuffle partition. Ids are consecutive within a partition.
    range_stats = sorted(
        numbered_df.groupBy(RANGE_ID_COLUMN)
        .agg(count("*"), F.min(output_col))
        .collect()
    )
    starts = accumulate((row_count for _, row_count, _ in range_stats), initial=1)
    offsets = [
        (range_id, start - first_id)
        for (range_id, _, first_id), start in zip(range_stats, starts)
    ]
    offsets_df = create_local_dataframe(
        df.sparkSession, offsets, f"{RANGE_ID_COLUMN} int, _shift bigint"
    )
    joined_df = numbered_df.join(broadcast(offsets_df), RANGE_ID_COLUMN)
    return joined_df.withColumn(output_col, col(output_col) + col("_shift")).drop(
        RANGE_ID_COLUMN, "_shift"
    )


def assign_dense_ids(df: DataFrame, key: str, output_col: str, seed: int) -> DataFrame:
    """Assign ids 1 to n in a seeded pseudorandom order. `key` must be unique."""
    hashed_df = df.withColumn("_digest", seeded_digest(col(key), "uid", seed))
    return with_global_row_number(hashed_df, ["_digest"], output_col).drop("_digest")


def assign_range_partitions(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Range-partition by `keys` and then `order`, adding the partition id as `RANGE_ID_COLUMN`.

    Range boundaries are sampled, so the result is materialised to keep the ids stable.
    """
    partitioned_df = df.repartitionByRange(*keys, *order).withColumn(
        RANGE_ID_COLUMN, spark_partition_id()
    )
    return materialize(partitioned_df)


def running_sum(
    partitioned_df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add an inclusive running sum per key to the output of `assign_range_partitions`."""
    with_carry_df, local_sum = _carry(partitioned_df, keys, order, value_col, F.sum)
    total = zeroifnull("_carry") + zeroifnull(local_sum)
    return with_carry_df.withColumn(output_col, total).drop("_carry")


def running_max(
    partitioned_df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add an inclusive running maximum per key to the output of `assign_range_partitions`."""
    with_carry_df, local_max = _carry(partitioned_df, keys, order, value_col, F.max)
    return with_carry_df.withColumn(output_col, greatest("_carry", local_max)).drop(
        "_carry"
    )


def _carry(
    partitioned_df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value_col: str,
    aggregate: Callable[[str], Column],
) -> tuple[DataFrame, Column]:
    """Return the rows with `_carry` added, and the running aggregate within each range.

    `_carry` is the aggregate for the row's key over all preceding ranges.
    """
    keyed_df = partitioned_df.withColumn("_key", struct(*keys))
    carry_window = (
        Window.partitionBy("_key")
        .orderBy(RANGE_ID_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Only a key spanning a range's lower boundary has a carry, so at most one row per range remains.
    carries_df = (
        keyed_df.groupBy("_key", RANGE_ID_COLUMN)
        .agg(aggregate(value_col).alias("_carry"))
        .withColumn("_carry", aggregate("_carry").over(carry_window))
        .where(isnotnull("_carry"))
    )
    local_window = Window.partitionBy(*keys, RANGE_ID_COLUMN).orderBy(*order)
    local_agg = aggregate(value_col).over(
        local_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        keyed_df.join(broadcast(carries_df), ["_key", RANGE_ID_COLUMN], "left").drop(
            "_key"
        ),
        local_agg,
    )
