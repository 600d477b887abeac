"""SparkSession setup and the default configuration that the jobs rely on."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

RUNTIME_DEFAULTS = {
    # Split skewed join partitions even if the next aggregation then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Skew is measured in compressed bytes, and rows that share a hot token compress unusually well.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    # JSON records may contain duplicate keys; the last value is kept.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Python workers use memory outside the JVM heap, so batches of long strings must stay small.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    # The streaming queries never drop late data, so their state must be kept off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

STARTUP_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Recording the Python call site of every column expression slows down building wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Per-session class loaders slow down codegen and are unnecessary in a single-user application.
    "spark.sql.artifact.isolation.enabled": "false",
    # Multi-step jobs reuse generated code, for example when deduplicating users.
    "spark.sql.codegen.cache.maxEntries": "4000",
}


def apply_defaults(spark: SparkSession) -> None:
    """Apply `RUNTIME_DEFAULTS` to `spark` without overriding values that are already set."""
    for key, value in RUNTIME_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def build_session(
    app_name: str = "jointstats", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession for the jobs. `settings` overrides the library defaults."""
    options = {**STARTUP_DEFAULTS, **(settings or {})}
    spark = SparkSession.builder.appName(app_name).config(map=options).getOrCreate()
    apply_defaults(spark)
    return spark
