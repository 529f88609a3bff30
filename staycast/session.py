"""Spark session configuration that the jobs rely on."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

# Required for correct results: a duplicate key in a JSON object resolves to its last value.
REQUIRED_SETTINGS = {"spark.sql.variant.allowDuplicateKeys": "true"}

# Applied only if not already set on the session.
DEFAULT_SETTINGS = {
    # Optimize skewed joins even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Small aggregates often fan out to many hotels downstream, so avoid coalescing them into one partition.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # The JVM does not JIT-compile longer methods, and interpreting them is slower than skipping whole-stage codegen.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # A task that writes to a few partitions keeps a file open for each, instead of sorting all its rows.
    "spark.sql.maxConcurrentOutputFileWriters": "16",
    # Arrow batches of long strings are copied several times off-heap, in both the JVM and Python.
    "spark.sql.execution.arrow.maxBytesPerBatch": "2m",
    # Readings are accepted however late they arrive, so streaming state outgrows the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Forecasts repeat a reading for each hotel and a hotel for each reading. Snappy's 64 kB window is smaller than
# one town's hotel data, so its files are about six times as large.
WEATHER_SETTINGS = {"spark.sql.parquet.compression.codec": "zstd"}

# Fixed at session startup, so only :func:`build_session` can apply them. Iterative jobs plan many small queries.
STARTUP_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Reuse generated code across iterations, streams and batches instead of recompiling it.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Capturing the call site of each column expression takes several JVM calls.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# This many rows of a few hundred bytes can be sorted and grouped in a task's memory.
ROWS_PER_TASK = 500_000


def configure(spark: SparkSession) -> SparkSession:
    """Apply the library's settings to an existing session. This is idempotent."""
    for key, value in REQUIRED_SETTINGS.items():
        spark.conf.set(key, value)
    # Partition discovery needs one task per core, not one per directory.
    discovery_settings = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": spark.sparkContext.defaultParallelism
    }
    return _apply_default_settings(spark, DEFAULT_SETTINGS | discovery_settings)


def configure_for_weather(spark: SparkSession) -> SparkSession:
    """Run :func:`configure` and set the Parquet compression codec, unless it is already set."""
    return _apply_default_settings(configure(spark), WEATHER_SETTINGS)


def _apply_default_settings(spark: SparkSession, settings: dict) -> SparkSession:
    for key, value in settings.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def build_session(
    app_name: str = "staycast",
    master: str | None = None,
    settings: dict[str, str] | None = None,
) -> SparkSession:
    """Start a configured session. ``master`` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName(app_name).config(map=STARTUP_SETTINGS)
    if master is not None:
        builder = builder.master(master)
    return configure(builder.config(map=settings or {}).getOrCreate())


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_task_count(df: DataFrame) -> int:
    """Return a task count that uses all cores and bounds the rows per task. Triggers a count of ``df``."""
    return max(
        df.sparkSession.sparkContext.defaultParallelism,
        math.ceil(df.count() / ROWS_PER_TASK),
    )
