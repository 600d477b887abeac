"""Schema enforcement, including not-null checks on required fields."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import coalesce, col, count, raise_error
from pyspark.sql.types import StructField, StructType

from jointstats.sources.dataset import Dataset

logger = logging.getLogger(__name__)


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the columns of `schema` in order and cast them to their declared types.

    Spark's file sources ignore `nullable=False`, so the not-null check is built into the column
    expression: a null in a required field fails any job that evaluates it, with no extra scan.
    """
    return df.select([_conform_column(field) for field in schema])


def rebuild_table(
    dataset: Dataset, table_name: str, df: DataFrame, schema: StructType
) -> DataFrame:
    """Overwrite a table with `df` conformed to `schema`, log the row count, and return the table.

    Empty input produces an empty table with the declared types. A null in a required field fails
    the write and leaves the existing table unchanged.
    """
    write_metrics = Observation()
    table_df = dataset.write(
        table_name,
        conform_to_schema(df, schema).observe(write_metrics, count("*").alias("rows")),
    )
    logger.info("wrote %d rows to %s", write_metrics.get["rows"], table_name)
    return table_df


def _conform_column(field: StructField) -> Column:
    value = col(field.name).cast(field.dataType)
    if not field.nullable:
        value = coalesce(value, raise_error(f"required field {field.name} is null"))
    return value.alias(field.name)
