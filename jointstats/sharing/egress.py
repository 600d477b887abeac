"""Egress checks for query results that are written to files or used to train a model."""

from __future__ import annotations

from pyspark.sql import DataFrame

from jointstats.sharing.marks import require_egress_allowed
from jointstats.sharing.restricted import RestrictedFrame, as_restricted
from jointstats.sources.dataset import Dataset


def get_exportable_rows(result: DataFrame | RestrictedFrame) -> DataFrame:
    """Return the result's rows, raising `PolicyViolation` if any input share disallows egress."""
    return require_egress_allowed(as_restricted(result).rows())


def export(
    result: DataFrame | RestrictedFrame,
    dataset: Dataset,
    name: str,
    file_format: str = "parquet",
) -> DataFrame:
    """Write a result as a table and return a scan of it. Nothing is written if egress is denied."""
    return dataset.write(name, get_exportable_rows(result), file_format)
