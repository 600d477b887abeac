"""Versioned storage for a party's tables, with atomic full-table overwrites."""

from __future__ import annotations

import json
import logging
import re
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, lit
from pyspark.sql.types import StructType

from jointstats.runtime import create_local_dataframe
from jointstats.sharing.marks import require_egress_allowed
from jointstats.sources.formats import FILE_FORMATS
from jointstats.sources.storage import Folder

logger = logging.getLogger(__name__)

_DESCRIPTOR_FILE = "_table.json"
_VERSION_PATTERN = re.compile(r"v(\d{8})-[0-9a-f]{8}")


class Dataset:
    """A directory of named tables, created on first write.

    Each write goes to a new version directory and is committed by writing a descriptor file last.
    An interrupted write therefore leaves either the old table or the new one, and a job can
    overwrite a table that it is reading. Versions are never deleted; `superseded` lists those that
    a retention job can remove.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.folder = Folder(spark, str(path))

    def __truediv__(self, name: str) -> Dataset:
        """Return the dataset in the subdirectory `name`."""
        return Dataset(self.spark, (self.folder / name).path)

    def __contains__(self, name: str) -> bool:
        return self._current_version(name) is not None

    def __getitem__(self, name: str) -> DataFrame:
        """Read the table's current version."""
        version_dir = Folder(self.spark, self.location(name))
        descriptor = json.loads(version_dir.read_text(_DESCRIPTOR_FILE))
        return _read_version(
            version_dir, descriptor["format"], StructType.fromJson(descriptor["schema"])
        )

    def location(self, name: str) -> str:
        """Return the path of the table's current version."""
        version = self._current_version(name)
        if version is None:
            raise KeyError(f"no table {name!r} in {self.folder.path}")
        return (self.folder / name / version).path

    def write(
        self,
        name: str,
        df: DataFrame,
        file_format: str = "parquet",
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Create or overwrite a table and read it back. Raises if `df` does not allow egress."""
        require_egress_allowed(df)
        if file_format not in FILE_FORMATS:
            raise ValueError(f"file_format must be one of {', '.join(FILE_FORMATS)}")
        version_dir = self._new_version(name)
        # Rebalance to limit the files per partition while still splitting skewed partitions.
        output_df = df.hint("rebalance", *partition_by) if partition_by else df
        writer = output_df.write.options(**FILE_FORMATS[file_format].write_options)
        writer.partitionBy(*partition_by).save(version_dir.path, file_format)
        return _commit_version(version_dir, file_format, df.schema)

    def write_split(
        self, df: DataFrame, split_col: str, table_names: Mapping[str, str]
    ) -> list[DataFrame]:
        """Overwrite several tables in one pass. `table_names` maps `split_col` values to tables."""
        require_egress_allowed(df)
        staging_dir = self.folder / f"_staging-{uuid.uuid4().hex}"
        indexed_df = df.withColumn(
            split_col, array_position(lit(list(table_names)), col(split_col))
        )
        try:
            indexed_df.write.partitionBy(split_col).parquet(staging_dir.path)
            version_dirs = [self._new_version(name) for name in table_names.values()]
            for index, version_dir in enumerate(version_dirs, 1):
                if staging_dir.contains(partition := f"{split_col}={index}"):
                    (staging_dir / partition).move_to(version_dir)
        finally:
            staging_dir.delete()
        return [
            _commit_version(version_dir, "parquet", df.drop(split_col).schema)
            for version_dir in version_dirs
        ]

    def superseded(self, name: str) -> list[str]:
        """Return the paths of all versions older than the current one, committed or not."""
        current_version = self._current_version(name) or ""
        older_versions = [
            version for version in self._versions(name) if version < current_version
        ]
        return [(self.folder / name / version).path for version in older_versions]

    def report_versions(self, name: str) -> None:
        """Log the table's current and superseded paths and write them to `<name>_versions`."""
        current_path = self.location(name)
        superseded_paths = self.superseded(name)
        logger.info("the current files of %s are in %s", name, current_path)
        if superseded_paths:
            logger.warning(
                "earlier files of %s remain in %s", name, ", ".join(superseded_paths)
            )
        rows = [
            (path, path == current_path) for path in (*superseded_paths, current_path)
        ]
        report_df = create_local_dataframe(
            self.spark, rows, "folder string, is_current boolean"
        )
        self.write(f"{name}_versions", report_df.coalesce(1), "json")

    def _new_version(self, name: str) -> Folder:
        version_numbers = [
            int(_VERSION_PATTERN.fullmatch(version)[1])
            for version in self._versions(name)
        ]
        return (
            self.folder
            / name
            / f"v{max(version_numbers, default=0) + 1:08d}-{uuid.uuid4().hex[:8]}"
        )

    def _versions(self, name: str) -> list[str]:
        return [
            entry
            for entry in (self.folder / name).names()
            if _VERSION_PATTERN.fullmatch(entry)
        ]

    def _current_version(self, name: str) -> str | None:
        for version in reversed(self._versions(name)):
            if (self.folder / name / version).contains(_DESCRIPTOR_FILE):
                return version
        return None


def _commit_version(
    version_dir: Folder, file_format: str, schema: StructType
) -> DataFrame:
    descriptor = {"format": file_format, "schema": schema.jsonValue()}
    version_dir.write_text(_DESCRIPTOR_FILE, json.dumps(descriptor))
    return _read_version(version_dir, file_format, schema)


def _read_version(
    version_dir: Folder, file_format: str, schema: StructType
) -> DataFrame:
    reader = version_dir.spark.read.options(**FILE_FORMATS[file_format].read_options)
    return reader.load(version_dir.path, file_format, schema)
