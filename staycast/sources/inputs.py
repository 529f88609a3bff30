"""Schemas and readers for the five input tables, each a Parquet file or directory named ``<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staycast.session import configure_for_weather

RECORD_SCHEMA = "record_id BIGINT, key STRING, value STRING, sent_at TIMESTAMP"

# The declared fields of a weather reading, in the order producers write them.
WEATHER_FIELDS = {
    "lng": "double",
    "lat": "double",
    "avg_tmpr_f": "double",
    "avg_tmpr_c": "double",
    "wthr_date": "string",
    "year": "int",
    "month": "int",
    "day": "int",
}

# The hotel directory's columns, excluding the hotel id.
HOTEL_ATTRIBUTES = {
    "name": "string",
    "country": "string",
    "city": "string",
    "address": "string",
    "latitude": "double",
    "longitude": "double",
    "geohash": "string",
}

# Process a backlog in micro-batches of this size, so progress is checkpointed incrementally.
BATCH_BYTES = str(256 << 30)


def as_ddl(fields: dict[str, str]) -> str:
    """Format field names and types as a DDL schema string."""
    return ", ".join(f"{name} {sql_type}" for name, sql_type in fields.items())


SCHEMAS = {
    "weather_records": RECORD_SCHEMA,
    "hotel_records": RECORD_SCHEMA,
    "weather_readings": f"reading_id BIGINT, {as_ddl(WEATHER_FIELDS)}, sent_at TIMESTAMP",
    "hotels": f"hotel_id BIGINT, {as_ddl(HOTEL_ATTRIBUTES)}",
    "hotel_changes": (
        f"change_id BIGINT, hotel_id BIGINT, changed_at TIMESTAMP, deleted BOOLEAN, {as_ddl(HOTEL_ATTRIBUTES)}"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir}/{name}.parquet"


def stream_glob_pattern(path: str) -> str:
    """Return a glob that matches only this path. File stream sources accept a single file only as a glob."""
    parent, separator, name = path.rstrip("/").rpartition("/")
    return (
        f"{parent}{separator}{{{name}}}"
        if name.endswith((".parquet", ".json", ".orc"))
        else path
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return (
        configure_for_weather(spark)
        .read.schema(SCHEMAS[name])
        .parquet(table_path(data_dir, name))
    )


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a stream, starting from its earliest file."""
    reader = (
        configure_for_weather(spark)
        .readStream.schema(SCHEMAS[name])
        .option("maxBytesPerTrigger", BATCH_BYTES)
    )
    return reader.parquet(stream_glob_pattern(table_path(data_dir, name)))


def ensure_min_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan with few splits so expensive work uses all cores. Large scans are not shuffled."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores) if 2 * df.rdd.getNumPartitions() <= num_cores else df
    )
