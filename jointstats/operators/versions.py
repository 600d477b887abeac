"""Deduplicate rows by key and upsert changes into a table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, struct, when

from jointstats.operators.rows import column_named, union_all


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    count_as: str | None = None,
) -> DataFrame:
    """Return the latest row per key by `order`, breaking ties on the other columns in schema order.

    Nulls sort lowest and strings compare bytewise, so the result never depends on input order.
    Using an aggregate allows partial aggregation before the shuffle, however many versions a key
    has, and also works on streams. `count_as` names an extra column with the row count per key.
    """
    tiebreak_cols = [name for name in df.columns if name not in (*keys, *order)]
    latest_row = F.max(
        struct([column_named(name) for name in (*order, *tiebreak_cols)])
    )
    output_cols = [column_named(name) for name in df.columns]
    if count_as:
        output_cols.append(col("_versions").alias(count_as))
    grouped_df = df.groupBy(*keys).agg(
        latest_row.alias("_row"), count("*").alias("_versions")
    )
    return grouped_df.select(*keys, "_row.*", "_versions").select(output_cols)


def get_latest_records(
    df: DataFrame, key_col: str, value_cols: Sequence[str], order: str
) -> DataFrame:
    """Return one row per key, with the `value_cols` of its latest record by `order`."""
    return latest_per_key(
        df.select(key_col, order, *value_cols), [key_col], [order]
    ).drop(order)


def distinct_rows(df: DataFrame, *columns: str) -> DataFrame:
    """Return the distinct combinations of `columns`, treating nulls as equal."""
    return df.select(*columns).distinct()


def upsert_changes(
    target_df: DataFrame,
    changes_df: DataFrame,
    key_col: str,
    value_cols: Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    """Upsert `changes_df` into `target_df` in a single shuffle, returning one row per key.

    All `value_cols` come from the key's latest change by `order`, or from the target row if it has
    no change. `change_kind` is 'inserted', 'updated' or 'kept', and `stored` holds the full target
    row, if any.
    """
    union_df = union_all(
        [
            target_df.select(key_col, struct("*").alias("stored")),
            changes_df.select(key_col, struct(*order, *value_cols).alias("change")),
        ]
    )
    merged_df = union_df.groupBy(key_col).agg(
        F.max("stored").alias("stored"), F.max("change").alias("change")
    )
    is_unchanged = isnull("change")
    merged_values = [
        when(is_unchanged, col("stored")[name])
        .otherwise(col("change")[name])
        .alias(name)
        for name in value_cols
    ]
    change_kind = (
        when(is_unchanged, "kept")
        .when(isnull("stored"), "inserted")
        .otherwise("updated")
    )
    return merged_df.select(
        key_col, *merged_values, change_kind.alias("change_kind"), "stored"
    )
