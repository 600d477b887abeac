"""Detect, count and redact sensitive values in text. Results never include a detected value."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bool_or,
    col,
    concat_ws,
    count_if,
    isnotnull,
    length,
    lit,
    posexplode,
    size,
    struct,
    try_divide,
    when,
    zip_with,
)
from pyspark.sql.types import StringType

from jointstats.functions.detectors import DETECTORS, Detector
from jointstats.functions.logic import any_of, is_true, explode_records
from jointstats.operators.rows import column_named, union_with_label
from jointstats.runtime import create_local_dataframe, ensure_min_parallelism

COLUMN_KEYS = ("table_name", "column_name")

# A column is sensitive if at least this fraction of its non-null values has a finding.
MIN_HIT_RATE = 0.01


def unpivot_string_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Unpivot the tables' string columns into `table_name`, `column_name` and `value` rows.

    Every column also gets one null placeholder row, so it is reported even if its table is empty.
    """
    unpivoted_dfs, placeholder_rows = {}, []
    for table, df in tables.items():
        string_cols = [
            field.name for field in df.schema if isinstance(field.dataType, StringType)
        ]
        if string_cols:
            strings_df = ensure_min_parallelism(
                df.select([column_named(name) for name in string_cols])
            )
            unpivoted_dfs[table] = strings_df.unpivot([], None, "column_name", "value")
            placeholder_rows += [(table, name, None) for name in string_cols]
    if not unpivoted_dfs:
        raise ValueError("the tables have no string column")
    union_df = union_with_label(unpivoted_dfs, "table_name")
    return union_df.union(
        create_local_dataframe(
            union_df.sparkSession, placeholder_rows, union_df.schema.toNullable()
        )
    )


def has_finding(text: Column, detectors: Sequence[Detector] = DETECTORS) -> Column:
    """Return whether any detector finds a sensitive value in the text."""
    return any_of(detector.count(detector.matches(text)) > 0 for detector in detectors)


def count_findings(
    df: DataFrame,
    text_col: str,
    group_cols: Sequence[str],
    detectors: Sequence[Detector] = DETECTORS,
) -> DataFrame:
    """Count findings per group and `detector` in a single pass over the data.

    `hit_values` is the number of values with a finding and `findings` is the total number of
    findings. `all_values`, `scanned_values` (non-null) and `flagged_values` (flagged by any
    detector) are group-level counts.
    """
    count_exprs = [
        detector.count(detector.matches(col(text_col))) for detector in detectors
    ]
    count_cols = [col(f"count_{index}") for index in range(len(detectors))]
    counts_df = df.select(
        *group_cols,
        isnotnull(text_col).alias("scanned"),
        *[count.alias(f"count_{index}") for index, count in enumerate(count_exprs)],
    )
    totals_df = counts_df.groupBy(*group_cols).agg(
        F.count("*").alias("all_values"),
        count_if("scanned").alias("scanned_values"),
        count_if(any_of(count > 0 for count in count_cols)).alias("flagged_values"),
        array([count_if(count > 0) for count in count_cols]).alias("hits"),
        array([F.sum(count) for count in count_cols]).alias("sums"),
    )
    detector_stats = explode_records(
        {
            "detector": detector.name,
            "hit_values": totals_df.hits[i],
            "findings": totals_df.sums[i],
        }
        for i, detector in enumerate(detectors)
    )
    return totals_df.select("*", detector_stats).drop("hits", "sums")


def scan_tables(
    tables: Mapping[str, DataFrame], detectors: Sequence[Detector] = DETECTORS
) -> DataFrame:
    """Run `count_findings` on every string column of the tables."""
    return count_findings(
        unpivot_string_columns(tables), "value", COLUMN_KEYS, detectors
    )


def meets_min_rate(hits_col: str, min_rate: float = MIN_HIT_RATE) -> Column:
    """Return whether `hits_col` is positive and at least `min_rate` of the scanned values."""
    return is_true(
        (col(hits_col) > 0) & (try_divide(hits_col, "scanned_values") >= min_rate)
    )


def label_columns(
    scan_df: DataFrame,
    detectors: Sequence[Detector] = DETECTORS,
    min_rate: float = MIN_HIT_RATE,
) -> DataFrame:
    """Return one row per column in a `scan_tables` result, with an `is_<category>` flag per category.

    A flag is set if any single detector in that category reaches `min_rate`.
    """
    names_by_category: dict[str, list[str]] = {}
    for detector in detectors:
        names_by_category.setdefault(detector.category, []).append(detector.name)
    meets_threshold = meets_min_rate("hit_values", min_rate)
    flags = [
        bool_or(meets_threshold & col("detector").isin(names)).alias(f"is_{category}")
        for category, names in names_by_category.items()
    ]
    return scan_df.groupBy(*COLUMN_KEYS, "scanned_values").agg(*flags)


def locate_findings(
    df: DataFrame,
    key_col: str,
    text_col: str,
    detectors: Sequence[Detector] = DETECTORS,
) -> DataFrame:
    """Return each finding's key, `detector`, 1-based `start_position` and `match_length`.

    Positions and lengths are in code points. Positions come from a running sum of gap and match
    lengths, so only the lengths are shuffled, not the text. `key_col` must be unique per row.
    """

    def build_spans(detector: Detector, matches: Column) -> Column:
        def build_span(match: Column, gap: Column) -> Column:
            return struct(
                length(gap).alias("gap_length"),
                length(match).alias("match_length"),
                detector.accepts(match).alias("accepted"),
            )

        return when(
            size(matches) > 0,
            zip_with(matches, detector.gaps(col(text_col)), build_span),
        )

    matches_df = ensure_min_parallelism(df.select(key_col, text_col)).withColumns(
        {
            f"_matches_{i}": detector.matches(col(text_col))
            for i, detector in enumerate(detectors)
        }
    )
    detector_spans = explode_records(
        {
            "detector": detector.name,
            "spans": build_spans(detector, col(f"_matches_{i}")),
        }
        for i, detector in enumerate(detectors)
    )
    running_window = Window.partitionBy(key_col, "detector").orderBy("index")
    end_position = F.sum(col("gap_length") + col("match_length")).over(running_window)
    return (
        matches_df.select(key_col, detector_spans)
        .select(key_col, "detector", posexplode("spans").alias("index", "span"))
        .select(key_col, "detector", "index", "span.*")
        .where(isnotnull("match_length"))
        .withColumn(
            "start_position", (end_position - col("match_length") + 1).cast("int")
        )
        .where("accepted")
        .select(key_col, "detector", "start_position", "match_length")
    )


def redact(
    df: DataFrame, text_col: str, detectors: Sequence[Detector] = DETECTORS
) -> DataFrame:
    """Replace each finding in `text_col` with its detector's placeholder and count `replacements`.

    Detectors are applied in order, each to the output of the previous one.
    """
    redacted_df = ensure_min_parallelism(df).withColumn(
        "replacements", lit(0).cast("long")
    )
    text, matches = col(text_col), col("_matches")
    for detector in detectors:
        redacted_df = redacted_df.withColumn(
            "_matches", detector.matches(text)
        ).withColumns(
            {
                text_col: _replace_findings(detector, text, matches),
                "replacements": col("replacements") + detector.count(matches),
            }
        )
    return redacted_df.drop("_matches")


def _replace_findings(detector: Detector, text: Column, matches: Column) -> Column:
    def redact_segment(gap: Column, match: Column) -> Column:
        replacement = when(detector.accepts(match), detector.placeholder).otherwise(
            match
        )
        return concat_ws("", gap, replacement)

    redacted_text = array_join(
        zip_with(detector.gaps(text), matches, redact_segment), ""
    )
    return when(size(matches) > 0, redacted_text).otherwise(text)
