"""Batch and streaming readers for source tables."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from jointstats.session import apply_defaults
from jointstats.sources.dataset import Dataset
from jointstats.sources.storage import Folder

CATALOG_PREFIX = "catalog:"

# Caps micro-batch size during a backlog, which also limits what a hot key can send to one task.
MAX_BYTES_PER_BATCH = 32 * 2**30


class TableAddress(NamedTuple):
    """A serializable table reference that can be reused across Spark sessions.

    `location` is either `catalog:<database>` or a directory. A directory contains `<name>.parquet`
    (a single file or a directory of files) or a table `<name>` written by a job through `Dataset`.
    """

    location: str
    name: str

    def exists(self, spark: SparkSession) -> bool:
        """Return whether a table exists at this address."""
        if table := self._catalog_name():
            return spark.catalog.tableExists(table)
        return self._is_plain(spark) or self.name in Dataset(spark, self.location)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the current snapshot of the table without enforcing a schema."""
        if table := self._catalog_name():
            return spark.read.table(table)
        if not self._is_plain(spark) and self.name in (
            dataset := Dataset(spark, self.location)
        ):
            return dataset[self.name]
        return spark.read.parquet(self._files(spark, self.name).path)

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream a catalog or Parquet table: existing rows first, then rows from new files."""
        reader = spark.readStream.option("maxBytesPerTrigger", MAX_BYTES_PER_BATCH)
        if table := self._catalog_name():
            return reader.table(table)
        files = self._files(spark, self.name)
        # The file source requires a directory or a glob, so pass a single file as a glob.
        path = (
            self._files(spark, f"{{{self.name}}}").path
            if files.is_file()
            else files.path
        )
        return reader.schema(self.read(spark).schema).parquet(path)

    def _is_plain(self, spark: SparkSession) -> bool:
        return Folder(spark, self.location).contains(f"{self.name}.parquet")

    def _files(self, spark: SparkSession, stem: str) -> Folder:
        return Folder(spark, self.location) / f"{stem}.parquet"

    def _catalog_name(self) -> str | None:
        if not self.location.startswith(CATALOG_PREFIX):
            return None
        return f"{self.location.removeprefix(CATALOG_PREFIX)}.{self.name}"


def store(dataset: Dataset, name: str, rows: DataFrame) -> TableAddress:
    """Create or replace a table in the dataset and return its address."""
    dataset.write(name, rows)
    return TableAddress(dataset.folder.path, name)


class NamedTables(Mapping[str, DataFrame]):
    """A lazy mapping of table names to DataFrames. Files are listed on first access."""

    def __init__(
        self, spark: SparkSession, addresses: Mapping[str, TableAddress]
    ) -> None:
        self._spark = spark
        self._addresses = addresses
        self._scans: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._scans:
            self._scans[name] = self._addresses[name].read(self._spark)
        return self._scans[name]

    def __iter__(self) -> Iterator[str]:
        return iter(self._addresses)

    def __len__(self) -> int:
        return len(self._addresses)


class SourceTables:
    """Provides access to the tables at any location that `TableAddress` supports."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        apply_defaults(spark)
        self.spark = spark
        self._location = str(location)
        self._scans: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        """Read the table without enforcing a schema."""
        if name not in self._scans:
            self._scans[name] = self.address(name).read(self.spark)
        return self._scans[name]

    def address(self, name: str) -> TableAddress:
        """Return the table's address."""
        return TableAddress(self._location, name)

    def subset(self, names: Sequence[str]) -> NamedTables:
        """Return a lazy mapping of the given tables."""
        return NamedTables(self.spark, {name: self.address(name) for name in names})

    def stream(self, name: str) -> DataFrame:
        """Read the table as a streaming DataFrame."""
        return self.address(name).stream(self.spark)
