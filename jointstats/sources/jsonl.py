"""Strict loading of newline-delimited JSON.

Spark's JSON source coerces values (a number becomes a string, "NaN" a double) and ignores anything
after the first object on a line. Lines are therefore parsed as variants, which preserve each
value's original JSON type. The input is a DataFrame with `file_name` and `line_text` columns, from
either `read_lines` or a landing table with the same schema.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    count,
    is_valid_utf8,
    isnotnull,
    isnull,
    lit,
    struct,
    try_parse_json,
    try_variant_get,
    variant_get,
    when,
)
from pyspark.sql.types import StructType

from jointstats.functions.json_values import variant_type_name, cast_variant_strict
from jointstats.functions.logic import any_of, explode_records
from jointstats.runtime import materialize, ensure_min_parallelism
from jointstats.session import apply_defaults
from jointstats.sources.dataset import Dataset
from jointstats.sources.schemas import rebuild_table

_END_OF_LINE = uuid.uuid4().hex


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read all files at `path`, returning one row per line."""
    text_df = spark.read.text(str(path), recursiveFileLookup=True)
    return text_df.select(
        col("_metadata.file_path").alias("file_name"), col("value").alias("line_text")
    )


def drop_blank_lines(lines_df: DataFrame) -> DataFrame:
    """Drop lines that are empty or contain only whitespace."""
    return lines_df.where(col("line_text").rlike(r"(?U)\S"))


def parse_lines(lines_df: DataFrame, schema: StructType) -> DataFrame:
    """Parse each non-blank line into a `record`, with a rejection `reason` if it is invalid.

    The reason is the first failed check, in order: 'malformed' (not exactly one JSON object in
    UTF-8), 'missing_required', 'wrong_type'. Fields not in the schema are ignored, and duplicate
    keys resolve to their last value.
    """
    apply_defaults(lines_df.sparkSession)
    # The parser stops after one value, so wrap the line in an array ending in a random sentinel.
    # The sentinel is the second element only if the line contains exactly one value.
    wrapped_line = concat(lit("["), "line_text", lit(f',"{_END_OF_LINE}"]'))
    variant_cols = {
        f"_raw_{field.name}": variant_get("_json", f"$[0]['{field.name}']", "variant")
        for field in schema
    }
    type_cols = {
        f"_kind_{field.name}": variant_type_name(col(f"_raw_{field.name}"))
        for field in schema
    }
    value_cols = {
        f"_value_{field.name}": cast_variant_strict(
            col(f"_raw_{field.name}"), col(f"_kind_{field.name}"), field.dataType
        )
        for field in schema
    }
    is_single_value = try_variant_get("_json", "$[1]", "string").eqNullSafe(
        _END_OF_LINE
    )
    is_object = is_valid_utf8("line_text") & col("line_text").rlike(r"^\s*\{")
    missing_required = [
        isnull(f"_kind_{field.name}") for field in schema if not field.nullable
    ]
    type_mismatches = [
        isnotnull(f"_kind_{name}") & isnull(f"_value_{name}") for name in schema.names
    ]
    reason = (
        when(~(is_single_value & is_object), "malformed")
        .when(any_of(missing_required), "missing_required")
        .when(any_of(type_mismatches), "wrong_type")
    )
    record = struct([col(f"_value_{name}").alias(name) for name in schema.names])
    # Use a generator to block predicate pushdown. With plain columns, Spark would push filters
    # below the parser and parse each line once per condition.
    parse_result = explode_records([{"record": record, "reason": reason}])
    return (
        drop_blank_lines(lines_df)
        .withColumn("_json", try_parse_json(wrapped_line))
        .withColumns(variant_cols)
        .withColumns(type_cols)
        .withColumns(value_cols)
        .select(*lines_df.columns, parse_result)
    )


def parse_and_split_lines(
    lines_df: DataFrame, schema: StructType
) -> tuple[DataFrame, DataFrame]:
    """Parse once and return the valid records and the invalid raw lines with their `reason`.

    Both DataFrames keep the other columns of `lines_df`.
    """
    is_invalid = isnotnull("reason")
    parsed_df = parse_lines(ensure_min_parallelism(lines_df), schema)
    parsed_df = materialize(
        parsed_df.withColumn("line_text", when(is_invalid, col("line_text")))
    )
    valid_df = parsed_df.where(~is_invalid).select(
        "record.*", *lines_df.drop("line_text").columns
    )
    return valid_df, parsed_df.where(is_invalid).drop("record")


def load_files(
    lines_df: DataFrame, schema: StructType, dataset: Dataset, table_name: str
) -> DataFrame:
    """Overwrite a table with the records from files that have no invalid lines, and return it.

    Rejected files are listed in `<table_name>_rejected_files` with their `bad_lines` count.
    """
    valid_df, invalid_df = parse_and_split_lines(
        lines_df.select("file_name", "line_text"), schema
    )
    invalid_counts_df = invalid_df.groupBy("file_name").agg(
        count("*").alias("bad_lines")
    )
    rejected_files_df = dataset.write(f"{table_name}_rejected_files", invalid_counts_df)
    return rebuild_table(
        dataset,
        table_name,
        valid_df.join(rejected_files_df, "file_name", "left_anti"),
        schema,
    )
