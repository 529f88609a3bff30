"""Streaming jobs that copy and archive raw records without parsing them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from staycast.functions import dates
from staycast.sources.inputs import RECORD_SCHEMA, stream_table, table_path
from staycast.sources.records import Feed, Folder
from staycast.sources.scratch import output_folder
from staycast.streaming.batches import Progress


def start_relay(
    spark: SparkSession, source: Feed, sink: Feed, progress: Progress
) -> StreamingQuery:
    """Copy one feed to another, such as a topic to a directory, starting from the earliest record."""
    return progress.start(sink.write_record_stream(source.read_record_stream(spark)))


def relay_weather_feed(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Stream the weather feed into a dedicated directory, and return the records written there."""
    out_dir = f"{output_folder(spark, out_dir)}/relay"
    source = Folder(table_path(data_dir, "weather_records"))
    sink = Folder(f"{out_dir}/records")
    start_relay(
        spark, source, sink, Progress(f"{out_dir}/progress", interval)
    ).awaitTermination()
    return sink.read_snapshot(spark)


def start_archiving(
    records: DataFrame, archive: Folder, progress: Progress
) -> StreamingQuery:
    """Append each record to the archive exactly once, partitioned by the UTC date of ``sent_at``."""
    dated_records = records.withColumn("sent_date", dates.to_utc_date("sent_at"))
    return progress.start(
        archive.write_record_stream(dated_records).partitionBy("sent_date")
    )


def archive_record_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Land the raw weather stream unchanged in date partitions, so it can be enriched again later."""
    out_dir = f"{output_folder(spark, out_dir)}/record_archive"
    archive = Folder(f"{out_dir}/records")
    records = stream_table(spark, data_dir, "weather_records")
    start_archiving(
        records, archive, Progress(f"{out_dir}/progress", interval)
    ).awaitTermination()
    return spark.read.schema(f"{RECORD_SCHEMA}, sent_date DATE").parquet(archive.path)
