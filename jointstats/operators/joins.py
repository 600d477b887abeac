"""Joins that handle skewed keys.

Spark's skew join optimisation applies only if both sides of the join come directly from a shuffle.
That is not the case for a side just deduplicated on the join key, as most lookups here are, so
`salted_lookup_join` salts the hot keys explicitly. No broadcast hints are used; Spark broadcasts a
side when it knows that side is small.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    isnotnull,
    isnull,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from jointstats.operators.rows import column_named
from jointstats.operators.versions import distinct_rows
from jointstats.runtime import get_shuffle_partitions

HOT_KEY_THRESHOLD = 0.01

# Salts are hashed to partitions, so a small partition count needs extra salts to fill evenly.
_MIN_SALT_BUCKETS = 64


def find_hot_keys(df: DataFrame, key: str) -> list[int]:
    """Return hashes of frequent keys, including all above `HOT_KEY_THRESHOLD` of the rows.

    The list has at most `1 / HOT_KEY_THRESHOLD` entries. Keys are hashed because the list ends up
    in query plans, which must not expose values such as email addresses.
    """
    hashes_df = df.where(isnotnull(key)).select(_key_hash(col(key)).alias("hash"))
    return list(hashes_df.stat.freqItems(["hash"], HOT_KEY_THRESHOLD).first()[0])


def is_hot_key(key: Column, hot: Sequence[int]) -> Column:
    """Return whether the key's hash is in `hot`, the result of `find_hot_keys`."""
    return _key_hash(key).isin(list(hot))


def explode_salts(is_hot: Column, num_salts: int) -> Column:
    """Generate every salt value for a hot-key row, and only salt 0 for any other row."""
    return explode(sequence(lit(0), when(is_hot, num_salts - 1).otherwise(0)))


def salted_lookup_join(
    fact_df: DataFrame,
    dimension_df: DataFrame,
    key: str,
    how: Literal["inner", "left"] = "inner",
    hot: Sequence[int] | None = None,
) -> DataFrame:
    """Join a fact table to a dimension with few rows per key, salting to avoid skew.

    Fact rows with a hot or null key are spread across salt buckets, and dimension rows with a hot
    key are replicated to every bucket. The choice of hot keys affects only partition balance, never
    the result. By default they are found by scanning the key column; if `fact_df` is expensive to
    compute, pass the `find_hot_keys` result for its source table as `hot`.
    """
    if how not in ("inner", "left"):
        raise ValueError("a lookup is an inner or a left join")
    num_salts = max(_MIN_SALT_BUCKETS, get_shuffle_partitions(fact_df.sparkSession))
    # Both sides must agree on which keys are hot, so cast to the common join key type first.
    key_type = fact_df.select(key).union(dimension_df.select(key)).schema[0].dataType
    is_hot = is_hot_key(
        col(key).cast(key_type), find_hot_keys(fact_df, key) if hot is None else hot
    )
    # Salts must be deterministic across task retries. The partition id spreads exact duplicates.
    hashable_cols = [
        column_named(name) for name, dtype in fact_df.dtypes if "map<" not in dtype
    ]
    hashed_salt = pmod(F.hash(spark_partition_id(), *hashable_cols), num_salts)
    fact_salt = when(is_hot | isnull(key), hashed_salt).otherwise(0)
    return (
        fact_df.withColumn("_lane", fact_salt)
        .join(
            dimension_df.withColumn("_lane", explode_salts(is_hot, num_salts)),
            [key, "_lane"],
            how,
        )
        .drop("_lane")
    )


def child_rows(
    parent_df: DataFrame, child_df: DataFrame, key: str, *parent_cols: str
) -> DataFrame:
    """Return the child rows that match a parent row, with `parent_cols` appended.

    Duplicate parent keys produce duplicate child rows.
    """
    parent_keys_df = parent_df.select(col(key).alias("_parent"), *parent_cols)
    return child_df.join(parent_keys_df, col(key) == col("_parent")).drop("_parent")


def filter_referenced_rows(
    dimension_df: DataFrame, fact_df: DataFrame, key: str, foreign_key: str
) -> DataFrame:
    """Return the dimension rows referenced by at least one fact row."""
    referenced_keys_df = distinct_rows(fact_df, foreign_key).toDF("_used")
    return dimension_df.join(referenced_keys_df, col(key) == col("_used"), "left_semi")


def remap_foreign_key(
    fact_df: DataFrame, mapping_df: DataFrame, key: str, new_key: str
) -> DataFrame:
    """Replace `key` with `new_key` from `mapping_df`, dropping unmatched fact rows."""
    return salted_lookup_join(fact_df, mapping_df.select(key, new_key), key).drop(key)


def intersect_keys(left_df: DataFrame, right_df: DataFrame, *keys: str) -> DataFrame:
    """Return the distinct keys present on both sides. Unlike `intersect`, null keys never match."""
    return distinct_rows(left_df, *keys).join(
        distinct_rows(right_df, *keys), list(keys)
    )


def join_with_duplicates(
    df: DataFrame, duplicates_df: DataFrame, key: str, hot: Sequence[int] | None = None
) -> DataFrame:
    """Inner join to a table whose rows for each key are mostly exact duplicates.

    Duplicates are collapsed to counts before the shuffle and expanded after the lookup, so no task
    performs a large many-to-many join.
    """
    counts_df = duplicates_df.groupBy(*duplicates_df.columns).agg(
        count("*").alias("_copies")
    )
    joined_df = salted_lookup_join(df, counts_df, key, hot=hot)
    return joined_df.withColumn("_copies", explode(sequence(lit(1), "_copies"))).drop(
        "_copies"
    )


def _key_hash(key: Column) -> Column:
    return xxhash64(key.cast("string"))
