"""Shuffle-free filters, projections and reshaping, plus two simple sort helpers."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping, Sequence
from datetime import date, timedelta
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc_nulls_last, explode, isnotnull, lit, when

PREVIEW_ROWS = 1000


def column_named(name: str) -> Column:
    """Return the top-level column with this exact name, which may contain dots or backticks."""
    return col(quote_identifier(name))


def quote_identifier(name: str) -> str:
    """Quote a name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def filter_date_range(
    df: DataFrame, time_col: str, start: date, end: date | None = None
) -> DataFrame:
    """Filter to rows from midnight on `start` (inclusive) to midnight on `end` (exclusive).

    The range defaults to one day. Bounds are cast to the column's type to allow predicate pushdown.
    """
    time_type = df.schema[time_col].dataType
    lower_bound, upper_bound = (
        lit(day.isoformat()).cast(time_type)
        for day in (start, end or start + timedelta(days=1))
    )
    return df.where((col(time_col) >= lower_bound) & (col(time_col) < upper_bound))


def exclude_statuses(
    df: DataFrame, status_col: str, excluded: Collection[str]
) -> DataFrame:
    """Drop rows whose status is null or exactly matches a value in `excluded`."""
    return df.where(isnotnull(status_col) & ~col(status_col).isin(*excluded))


def project_except(
    df: DataFrame, excluded: Collection[str], renames: Mapping[str, str] | None = None
) -> DataFrame:
    """Drop the excluded columns so they cannot be resolved downstream, then apply `renames`.

    After a plain `drop`, Spark still resolves a dropped column in a later filter or sort. Aliasing
    the DataFrame prevents this.
    """
    return df.drop(*excluded).withColumnsRenamed(dict(renames or {})).alias("visible")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def union_with_label(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union named DataFrames, prepending a `label_col` column with each row's source name."""
    return union_all(
        df.select(lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def expand_grouping_sets(
    df: DataFrame, levels: Mapping[str, Sequence[str]], label_col: str
) -> DataFrame:
    """Replicate each row once per level, nulling the grouping columns that level does not use.

    Grouping the result by `label_col` and all level columns gives named grouping sets. Unlike
    `rollup`, this preserves the input partitioning, so data already partitioned by privacy unit
    needs no further shuffle to count distinct units at every level.
    """
    levels_by_column: dict[str, list[str]] = {}
    for level, columns in levels.items():
        for column in columns:
            levels_by_column.setdefault(column, []).append(level)
    return df.withColumn(label_col, explode(lit(list(levels)))).withColumns(
        {
            name: when(col(label_col).isin(level_names), col(name))
            for name, level_names in levels_by_column.items()
        }
    )


def order_by_metric(df: DataFrame, metric_col: str, *tiebreak_cols: str) -> DataFrame:
    """Sort by `metric_col` descending with nulls last, then by `tiebreak_cols`."""
    return df.orderBy(desc_nulls_last(metric_col), *tiebreak_cols)


def preview(
    df: DataFrame, order: Sequence[str] = (), limit: int = PREVIEW_ROWS
) -> DataFrame:
    """Return up to `limit` rows: the first by `order` for a repeatable result, otherwise any."""
    return (df.orderBy(*order) if order else df).limit(limit)
