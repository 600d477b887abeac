"""Helpers for running SQL on the source tables and comparing results regardless of row order."""

import contextlib
import math
import uuid
from collections.abc import Iterable, Iterator
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from jointstats.catalog import prepend_common_ctes

_RECORDING = "tests.recording"
_recordings: dict[str, list[str]] = {}


def run_sql(statement: str, data_dir: str | Path) -> pa.Table:
    """Run a DuckDB query with each Parquet table in `data_dir` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(statement))


def query(statement: str, data_dir: str | Path) -> list[dict]:
    """Run a DuckDB query with the jobs' common CTEs available and return the rows as dicts."""
    return run_sql(prepend_common_ctes(statement), data_dir).to_pylist()


def get_query_plan(df: DataFrame) -> str:
    """Return the DataFrame's logical and physical query plans."""
    return df._jdf.queryExecution().toString()


def recording_writer(df: DataFrame) -> DataFrameWriter:
    """Replacement for `DataFrame.write` that records query plans for `written_plans`."""
    if recording_id := df.sparkSession.sparkContext.getLocalProperty(_RECORDING):
        _recordings[recording_id].append(get_query_plan(df))
    return DataFrameWriter(df)


@contextlib.contextmanager
def written_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Capture the query plans of all DataFrames written by this thread and its child threads."""
    recording_id = uuid.uuid4().hex
    spark.sparkContext.setLocalProperty(_RECORDING, recording_id)
    try:
        yield _recordings.setdefault(recording_id, [])
    finally:
        spark.sparkContext.setLocalProperty(_RECORDING, None)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order and float rounding."""
    actual, expected = (_to_arrow(table) for table in (actual, expected))
    assert _column_types(actual) == _column_types(expected)
    assert_rows(_to_tuples(actual), _to_tuples(expected))


def assert_rows(actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows match, ignoring row order and float rounding."""
    actual = actual.collect() if isinstance(actual, DataFrame) else actual
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        rows_match = len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        )
        assert rows_match, f"found {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, expected {len(expected)}"


def _to_arrow(table: DataFrame | pa.Table) -> pa.Table:
    return table.toArrow() if isinstance(table, DataFrame) else table


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, str(field.type).removeprefix("large_")) for field in table.schema
    ]


def _to_tuples(table: pa.Table) -> Iterable[tuple]:
    return zip(*(column.to_pylist() for column in table.columns))


def _sort_key(row: tuple) -> list[str]:
    return [
        f"{value + 0.0:.6e}" if isinstance(value, float) else repr(value)
        for value in row
    ]


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        both_nan = math.isnan(found) and math.isnan(wanted)
        return both_nan or math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted
