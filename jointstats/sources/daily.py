"""Related tables that are partitioned by day and updated together atomically."""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from jointstats.operators.rows import union_all
from jointstats.runtime import create_local_dataframe
from jointstats.sources.dataset import Dataset

_MANIFEST_TABLE = "loads_by_day"


class DailyTables:
    """Day-partitioned tables with atomic partition overwrites and appends across all tables.

    Each run writes to its own load directory, then commits it to a manifest with one row per day
    and load. Readers resolve loads through the manifest, so they never see a partial write (such
    as orders without their items), and files for other days are left untouched. Concurrent writers
    are not supported.
    """

    def __init__(self, dataset: Dataset, day_column: str) -> None:
        self.dataset = dataset
        self.day_column = day_column

    def days(self) -> set[date]:
        """Return the committed days."""
        return {day for day, _ in self._manifest()}

    def new_load(self) -> Dataset:
        """Return a new dataset for one run's tables, which must be partitioned by `day_column`."""
        return self.dataset / f"load-{uuid.uuid4().hex}"

    def commit(self, load: Dataset, days: Collection[date], replace: bool) -> None:
        """Commit `load` for `days`, overwriting them if `replace` is set or appending otherwise."""
        entries = [
            entry for entry in self._manifest() if not (replace and entry[0] in days)
        ]
        entries += [(day, load.folder.name) for day in days]
        manifest_df = create_local_dataframe(
            self.dataset.spark, entries, "day date, load string"
        )
        self.dataset.write(_MANIFEST_TABLE, manifest_df.coalesce(1))

    def read(
        self, *tables: str, days: Collection[date] | None = None
    ) -> list[DataFrame]:
        """Read each table's committed rows for `days`, or for all days by default.

        Returns an empty list if no committed day matches.
        """
        days_by_load = defaultdict(list)
        for day, load in self._manifest():
            if days is None or day in days:
                days_by_load[load].append(day)

        def read_table(table: str) -> DataFrame:
            return union_all(
                (self.dataset / load)[table].where(col(self.day_column).isin(load_days))
                for load, load_days in days_by_load.items()
            )

        return [read_table(table) for table in tables] if days_by_load else []

    def _manifest(self) -> list[tuple[date, str]]:
        if _MANIFEST_TABLE not in self.dataset:
            return []
        return [
            (entry.day, entry.load) for entry in self.dataset[_MANIFEST_TABLE].collect()
        ]
