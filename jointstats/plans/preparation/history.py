"""Daily snapshots of the merchant's history, incrementally updated with late-arriving orders."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from datetime import date, datetime, timedelta
from functools import partial
from itertools import batched

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_set,
    count_distinct,
    count_if,
    lit,
    to_date,
)

from jointstats.operators.rows import filter_date_range, union_with_label, union_all
from jointstats.plans.agreement import MERCHANT
from jointstats.plans.parties import DataDir, Parties, get_output_dataset
from jointstats.plans.preparation.snapshots import ShopTables, subset_by_orders
from jointstats.plans.registry import job
from jointstats.runtime import run_concurrently
from jointstats.sources.daily import DailyTables
from jointstats.sources.dataset import Dataset

DAY_COLUMN = "snapshot_day"

# Items and users are scanned once per commit, and an interruption loses at most one commit's work.
DAYS_PER_COMMIT = 366

FIRST_RUN_CUTOFF = datetime(2025, 9, 25)


class SnapshotHistory:
    """Orders with their items and users, partitioned by order creation date."""

    def __init__(self, source: ShopTables, dataset: Dataset) -> None:
        self._source = source
        self._store = DailyTables(dataset, DAY_COLUMN)
        self._orders = source.orders.withColumn(
            DAY_COLUMN, to_date("created_at")
        ).dropna(subset=DAY_COLUMN)

    def read(self, days: Collection[date] | None = None) -> ShopTables:
        """Read the stored tables, scanning only the partitions for `days` (default: all)."""
        stored = self._store.read(*ShopTables._fields, days=days)
        return (
            ShopTables(*stored)
            if stored
            else subset_by_orders(self._source, self._orders.limit(0), DAY_COLUMN)
        )

    def backfill(self, days_per_commit: int = DAYS_PER_COMMIT) -> None:
        """Write a snapshot for every day that has orders and is not stored yet."""
        missing_days = sorted(_collect_order_days(self._orders) - self._store.days())
        for days in batched(missing_days, days_per_commit):
            self.rebuild(days)

    def rebuild(self, days: Collection[date]) -> None:
        """Overwrite only the partitions for `days` with the current source data."""
        load = self._store.new_load()
        orders_in_range = filter_date_range(
            self._orders, "created_at", min(days), max(days) + timedelta(days=1)
        )
        self._write(load, orders_in_range.where(col(DAY_COLUMN).isin(*days)))
        self._store.commit(load, days, replace=True)

    def refresh(self, condition: Column) -> ShopTables:
        """Append source orders that match `condition` and are not stored yet; return the new rows.

        Their items are appended too, as are any of their users missing from that day's partition.
        """
        orders = self._orders.where(condition)
        stored = self.read(_collect_order_days(orders))
        load = self._store.new_load()
        added = self._write(
            load, _filter_new_rows(orders, stored.orders, "order_id"), stored.users
        )
        if days := _collect_order_days(added.orders):
            self._store.commit(load, days, replace=False)
        return added

    def _write(
        self, load: Dataset, orders: DataFrame, existing_users: DataFrame | None = None
    ) -> ShopTables:
        write = partial(load.write, partition_by=[DAY_COLUMN])
        subset = subset_by_orders(self._source, write("orders", orders), DAY_COLUMN)
        users = (
            subset.users
            if existing_users is None
            else _filter_new_rows(subset.users, existing_users, "id", DAY_COLUMN)
        )
        write_tasks = [
            partial(write, "order_items", subset.order_items),
            partial(write, "users", users),
        ]
        return ShopTables(subset.orders, *run_concurrently(load.spark, write_tasks))


@job
def snapshot_backfill_by_day(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    rebuild_day: date | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Backfill the missing daily snapshots and return row counts per day.

    Rerunning resumes an interrupted backfill. `rebuild_day` is overwritten even if already stored.
    """
    source = ShopTables.from_sources(Parties(spark, data_dir))
    history = SnapshotHistory(source, _get_history_dataset(spark, output_dir))
    if rebuild_day:
        history.rebuild([rebuild_day])
    history.backfill()
    count_columns = _row_count_columns(
        ("order_rows", "item_rows", "user_rows"), lit(True)
    )
    tagged_df = _union_tagged_rows({"stored": history.read()})
    return tagged_df.groupBy(DAY_COLUMN).agg(
        *count_columns, count_distinct("email").alias("distinct_emails")
    )


@job
def snapshot_late_refresh(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    cutoff: datetime = FIRST_RUN_CUTOFF,
    output_dir: str | None = None,
) -> DataFrame:
    """Merge orders loaded since `cutoff` into the daily snapshots; count total and added rows.

    Missing days are first backfilled from the orders loaded before the cutoff.
    """
    source = ShopTables.from_sources(Parties(spark, data_dir))
    dataset = _get_history_dataset(spark, output_dir)
    timestamp_type = source.orders.schema["loaded_at"].dataType
    is_late = col("loaded_at") >= lit(cutoff.isoformat()).cast(timestamp_type)
    SnapshotHistory(
        source._replace(orders=source.orders.where(~is_late)), dataset
    ).backfill()
    history = SnapshotHistory(source, dataset)
    added = history.refresh(is_late)
    tagged_df = _union_tagged_rows({"stored": history.read(), "added": added})
    return tagged_df.groupBy(DAY_COLUMN).agg(
        *_row_count_columns(
            ("order_rows", "item_rows", "user_rows"), col("part") == "stored"
        ),
        *_row_count_columns(
            ("added_orders", "added_items", "added_users"), col("part") == "added"
        ),
    )


def _get_history_dataset(spark: SparkSession, output_dir: str | None) -> Dataset:
    return get_output_dataset(spark, output_dir) / MERCHANT / "daily_snapshots"


def _collect_order_days(orders: DataFrame) -> set[date]:
    return set(orders.agg(collect_set(DAY_COLUMN)).first()[0])


def _filter_new_rows(df: DataFrame, existing_df: DataFrame, *keys: str) -> DataFrame:
    return df.join(existing_df.select(*keys), list(keys), "left_anti").select(
        df.columns
    )


def _union_tagged_rows(tables_by_part: Mapping[str, ShopTables]) -> DataFrame:
    """Union each row's snapshot day, tagged with `part` and `table`; user rows include `email`."""
    return union_all(
        union_with_label(
            {
                "orders": tables.orders.select(DAY_COLUMN),
                "order_items": tables.order_items.select(DAY_COLUMN),
                "users": tables.users.select(DAY_COLUMN, "email"),
            },
            "table",
        ).withColumn("part", lit(part))
        for part, tables in tables_by_part.items()
    )


def _row_count_columns(
    aliases: tuple[str, str, str], condition: Column
) -> list[Column]:
    return [
        count_if(condition & (col("table") == table)).alias(alias)
        for table, alias in zip(ShopTables._fields, aliases)
    ]
