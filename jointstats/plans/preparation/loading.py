"""Load, upsert and export the provider's tables using newline-delimited JSON."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, isnotnull, isnull, lit, when

from jointstats.operators.rows import union_all
from jointstats.operators.tokens import TOKEN, backfill_tokens
from jointstats.operators.versions import upsert_changes
from jointstats.plans.agreement import PROVIDER, PROVIDER_SCHEMAS
from jointstats.plans.parties import DataDir, Parties, get_output_dataset
from jointstats.plans.registry import job
from jointstats.runtime import ensure_min_parallelism
from jointstats.sources.dataset import Dataset
from jointstats.sources.jsonl import (
    load_files,
    drop_blank_lines,
    parse_lines,
    read_lines,
    parse_and_split_lines,
)
from jointstats.sources.schemas import conform_to_schema

LANDING_TABLE = "provider_load_lines"

# When several lines share a key, the latest by these columns is kept.
ARRIVAL_ORDER_COLUMNS = ("landed_at", "line_id")


def filter_lines_for_table(landing_df: DataFrame, table: str) -> DataFrame:
    """Keep the landed lines that target the given provider table."""
    return landing_df.where(col("target_table") == table)


@job
def provider_users_load(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    files: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Rebuild the provider's accounts from JSONL files, loading each file atomically.

    Reads from the folder `files` if given, otherwise from the landing table.
    """
    return _rebuild_from_files(spark, data_dir, "provider_users", files, output_dir)


@job
def provider_transactions_load(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    files: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Rebuild the provider's payments from JSONL files, loading each file atomically.

    Reads from the folder `files` if given, otherwise from the landing table.
    """
    return _rebuild_from_files(
        spark, data_dir, "provider_transactions", files, output_dir
    )


@job
def load_reject_report(
    spark: SparkSession, data_dir: DataDir, *, output_dir: str | None = None
) -> DataFrame:
    """Quarantine the landed lines that cannot be loaded and report their rejection reasons.

    Rejected lines are written unchanged to `quarantine`, and per-file counts to `load_report`.
    """
    landing_df = Parties(spark, data_dir)[LANDING_TABLE]
    dataset = get_output_dataset(spark, output_dir) / PROVIDER
    checked_dfs = [
        parse_lines(
            ensure_min_parallelism(filter_lines_for_table(landing_df, table)), schema
        ).drop("record")
        for table, schema in PROVIDER_SCHEMAS.items()
    ]
    unknown_target_df = drop_blank_lines(landing_df).where(
        ~col("target_table").isin(*PROVIDER_SCHEMAS)
    )
    checked_dfs.append(unknown_target_df.withColumn("reason", lit("unknown_target")))
    quarantine_df = dataset.write(
        "quarantine", union_all(checked_dfs).where(isnotnull("reason"))
    )

    # Each line appears once with a null reason, and each rejected line again with its reason,
    # so the counts can be derived without parsing twice.
    combined_df = union_all([drop_blank_lines(landing_df), quarantine_df])
    bad_line_count = count("reason")
    file_counts = combined_df.groupBy("file_name").agg(
        (count_if(isnull("reason")) - bad_line_count).alias("good_lines"),
        bad_line_count.alias("bad_lines"),
    )
    dataset.write("load_report", file_counts)
    return quarantine_df.select("line_id", "file_name", "target_table", "reason")


@job
def transactions_upsert(
    spark: SparkSession, data_dir: DataDir, *, output_dir: str | None = None
) -> DataFrame:
    """Upsert the landed payment lines into the payment table, quarantining invalid lines."""
    dataset = get_output_dataset(spark, output_dir) / PROVIDER
    merged_df = _merge_landed_lines(
        Parties(spark, data_dir), dataset, "provider_transactions"
    )
    return dataset.write("provider_transactions", merged_df.drop("stored"))


@job
def provider_users_upsert(
    spark: SparkSession, data_dir: DataDir, *, salt: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the landed account lines into the accounts, recomputing tokens for changed emails."""
    dataset = get_output_dataset(spark, output_dir) / PROVIDER
    merged_df = _merge_landed_lines(Parties(spark, data_dir), dataset, "provider_users")
    if TOKEN in merged_df.schema["stored"].dataType.names:
        email_unchanged = col("stored.email") == col("email")
        merged_df = merged_df.withColumn(
            TOKEN, when(email_unchanged, col("stored")[TOKEN])
        )
    accounts = backfill_tokens(merged_df.drop("stored", "change_kind"), salt)
    return dataset.write("provider_users", accounts)


@job
def transactions_jsonl_export(
    spark: SparkSession, data_dir: DataDir, *, output_dir: str | None = None
) -> DataFrame:
    """Export the payments as JSONL and read the files back with the declared schema.

    Each run writes a new folder, which is listed in `transactions_export_versions` along with the
    earlier ones.
    """
    schema = PROVIDER_SCHEMAS["provider_transactions"]
    payments = conform_to_schema(
        Parties(spark, data_dir)["provider_transactions"], schema
    )
    dataset = get_output_dataset(spark, output_dir) / PROVIDER
    exported_df = dataset.write("transactions_export", payments, "json")
    dataset.report_versions("transactions_export")
    return conform_to_schema(exported_df, schema)


def _rebuild_from_files(
    spark: SparkSession,
    data_dir: DataDir,
    table: str,
    files: str | None,
    output_dir: str | None,
) -> DataFrame:
    if files:
        lines = read_lines(spark, files)
    else:
        lines = filter_lines_for_table(Parties(spark, data_dir)[LANDING_TABLE], table)
    dataset = get_output_dataset(spark, output_dir) / PROVIDER
    return load_files(lines, PROVIDER_SCHEMAS[table], dataset, table)


def _merge_landed_lines(sources: Parties, dataset: Dataset, table: str) -> DataFrame:
    """Upsert valid lines into the stored table (or its source if absent); quarantine the rest."""
    schema = PROVIDER_SCHEMAS[table]
    changes_df, rejected_df = parse_and_split_lines(
        filter_lines_for_table(sources[LANDING_TABLE], table), schema
    )
    dataset.write(f"{table}_quarantine", rejected_df)
    key, *value_columns = schema.names
    target_df = dataset[table] if table in dataset else sources[table]
    return upsert_changes(
        target_df, changes_df, key, value_columns, ARRIVAL_ORDER_COLUMNS
    )
