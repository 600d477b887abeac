"""Job runtime helpers: shared scratch storage, lineage truncation and concurrent actions."""

from __future__ import annotations

import re
import sys
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from jointstats.sharing.marks import is_view_only, view_only
from jointstats.sources.storage import Folder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

T = TypeVar("T")

# A function that writes a DataFrame and returns a scan of the result, like `materialize`.
MaterializeFn = Callable[..., DataFrame]


def get_shared_folder(spark: SparkSession) -> Folder:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    path = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not path:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="jointstats-"))
        path = sc.getCheckpointDir()
    return Folder(spark, path)


def new_scratch_folder(spark: SparkSession, label: str) -> Folder:
    """Return a uniquely named scratch folder under the shared folder."""
    return get_shared_folder(spark) / f"jointstats-{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, bucket_by: str | None = None) -> DataFrame:
    """Write `df` to a scratch table and return a scan of that table.

    The table survives executor loss. Unlike a cached or checkpointed DataFrame, it also gives the
    optimizer accurate size statistics for join planning and supports column pruning. It is deleted
    when the application exits. The view-only marker is preserved. A later join on the `bucket_by`
    column does not shuffle the table; each task writes one file per bucket it has rows for.
    """
    folder = new_scratch_folder(df.sparkSession, "step")
    scan = _store(df, folder, bucket_by)
    folder.delete_on_exit()
    return scan


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[MaterializeFn]:
    """Yield a `materialize` variant for intermediate tables that are deleted on context exit."""
    folder = new_scratch_folder(spark, "steps")
    try:
        yield lambda df, bucket_by=None: _store(
            df, folder / uuid.uuid4().hex, bucket_by
        )
    finally:
        folder.delete()


def _store(df: DataFrame, folder: Folder, bucket_by: str | None) -> DataFrame:
    spark = df.sparkSession
    if bucket_by is None:
        df.write.parquet(folder.path)
        scan = spark.read.schema(df.schema).parquet(folder.path)
    else:
        # Bucketing requires a catalog table. The scan keeps the bucket spec after the DROP TABLE.
        table_name = f"jointstats_{uuid.uuid4().hex}"
        writer = df.write.bucketBy(get_shuffle_partitions(spark), bucket_by)
        writer.saveAsTable(table_name, "parquet", path=folder.path)
        scan = spark.table(table_name)
        spark.sql(f"DROP TABLE {table_name}")
    return view_only(scan) if is_view_only(df) else scan


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame as a local relation, so reading it does not trigger a Spark job."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def ensure_min_parallelism(df: DataFrame) -> DataFrame:
    """Repartition `df` if it has fewer partitions than cores, ahead of expensive per-row work.

    Large inputs already have enough partitions and are not shuffled.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(num_cores) if df.rdd.getNumPartitions() < num_cores else df


def make_task_function(func: Callable[..., T], *args: Any) -> Callable[..., T]:
    """Bind `args` to `func` and pickle its module by value so executors need not import it."""
    cloudpickle.register_pickle_by_value(sys.modules[func.__module__])
    return partial(func, *args)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order.

    The actions inherit the caller's job group, and a failure in any of them is re-raised.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
