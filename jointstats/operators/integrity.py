"""Referential integrity and distribution drift checks."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    log,
    struct,
    when,
    zeroifnull,
)

from jointstats.functions.logic import explode_records
from jointstats.operators.rows import union_with_label

# Added to every bucket count so the logarithm stays finite when a bucket is empty on one side.
_SMOOTHING = 0.5


def audit_foreign_keys(
    keys: Mapping[str, DataFrame], relationships: Mapping[str, tuple[str, str]]
) -> DataFrame:
    """Count null and orphaned foreign keys across columns that hold the same kind of key.

    `keys` maps names to single-column DataFrames, and `relationships` maps each `link_name` to a
    (child, parent) pair of those names. All relationships share one pre-aggregated shuffle. The
    result has `child_rows`, `null_rows`, `orphan_rows` and the distinct count `orphan_keys`.
    """
    keys_df = union_with_label(
        {name: df.toDF("key") for name, df in keys.items()}, "source"
    )
    key_counts_df = keys_df.groupBy("key").agg(
        *[count_if(col("source") == name).alias(f"in_{name}") for name in keys]
    )

    def build_metrics(name: str, child: str, parent: str) -> Column:
        child_count = col(f"in_{child}")
        is_orphan = isnotnull("key") & (child_count > 0) & (col(f"in_{parent}") == 0)
        return struct(
            lit(name).alias("link_name"),
            zeroifnull(F.sum(child_count)).alias("child_rows"),
            zeroifnull(F.sum(when(isnull("key"), child_count))).alias("null_rows"),
            zeroifnull(F.sum(when(is_orphan, child_count))).alias("orphan_rows"),
            count_if(is_orphan).alias("orphan_keys"),
        )

    report = array(
        [
            build_metrics(name, *relationship)
            for name, relationship in relationships.items()
        ]
    )
    return key_counts_df.agg(report.alias("links")).select(inline("links"))


def stability_index(
    df: DataFrame, features: Mapping[str, Column], in_first_col: str, in_second_col: str
) -> DataFrame:
    """Compute the population stability index (PSI) of each feature between two sets of rows.

    `features` maps each `feature_name` to a bucket expression, with null as its own bucket. The two
    boolean columns flag membership in each set. The result also has `bucket_count`, `first_rows`
    and `second_rows`. PSI is the sum of `(p - q) * ln(p / q)` over the smoothed proportions. Each
    side's proportions sum to 1, so the totals inside the logarithm cancel out and plain sums are
    enough for any number of buckets.
    """
    buckets = explode_records(
        {"feature_name": name, "bucket": bucket.cast("string")}
        for name, bucket in features.items()
    )
    counts_df = (
        df.where(col(in_first_col) | col(in_second_col))
        .select(in_first_col, in_second_col, buckets)
        .groupBy("feature_name", "bucket")
        .agg(
            count_if(in_first_col).alias("first"),
            count_if(in_second_col).alias("second"),
        )
    )
    first = col("first") + _SMOOTHING
    second = col("second") + _SMOOTHING
    log_ratio = log(first / second)
    psi = F.sum(first * log_ratio) / F.sum(first) - F.sum(second * log_ratio) / F.sum(
        second
    )
    return counts_df.groupBy("feature_name").agg(
        count("*").alias("bucket_count"),
        F.sum("first").alias("first_rows"),
        F.sum("second").alias("second_rows"),
        psi.alias("stability_index"),
    )
