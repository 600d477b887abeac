"""Shared Spark helpers for corpus operators: text columns, join keys and shuffle cleanup."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    octet_length,
    sha2,
    struct,
    substring,
    unhex,
    xxhash64,
)

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit(""))


def valid_utf8_text() -> Column:
    """Return `text` with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return make_valid_utf8(text_or_empty())


def text_digest() -> Column:
    """Return a 16-byte truncated SHA-256 digest that identifies the text, barring collisions."""
    return unhex(substring(sha2(text_or_empty(), 256), 1, 32))


def document_key() -> Column:
    """Build a non-null key from `doc_id` and `text` for joining results back to their rows.

    The key distinguishes texts that share an id, and avoids colocating duplicates of the same text.
    """
    return struct(
        xxhash64("doc_id", octet_length(text_or_empty())).alias("id_hash"),
        xxhash64(text_or_empty()).alias("text_hash"),
    )


def unique_column_name(df: DataFrame, prefix: str) -> str:
    """Generate a column name that does not collide with any column in `df`."""
    existing_names = {name.lower() for name in df.columns}
    return next(
        name for i in count() if (name := f"_{prefix}{i}") not in existing_names
    )


def join_lookup_column(
    df: DataFrame, key: Column, lookup_df: DataFrame, name: str
) -> DataFrame:
    """Left join column `name` from `lookup_df` onto `df` by `key`. Unmatched rows get null.

    `lookup_df` must have at most one row per key. It should also be materialized, so that Spark can
    broadcast it if it is small, and otherwise split the skewed keys of `df`.
    """
    key_col = unique_column_name(df, "key")
    value_col = unique_column_name(df, "value")
    values_df = lookup_df.select(col("key").alias(key_col), col(name).alias(value_col))
    joined_df = df.withColumn(key_col, key).join(values_df, key_col, "left")
    return joined_df.withColumn(name, col(value_col)).drop(key_col, value_col)


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup after each action, unless already configured."""
    if spark.conf.get(_SHUFFLE_CLEANUP_CONF, None) is not None:
        yield
        return
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.unset(_SHUFFLE_CLEANUP_CONF)
