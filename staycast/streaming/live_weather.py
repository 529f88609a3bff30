"""Hotel weather tables maintained incrementally from a stream. Late readings are never dropped."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from staycast.functions import dates
from staycast.functions.evaluation import evaluate_once
from staycast.operators import temperatures
from staycast.operators.changes import get_latest_records
from staycast.operators.decoding import decode_weather, drop_invalid
from staycast.operators.joins import Lookup
from staycast.operators.matching import HotelIndex
from staycast.sources.archive import (
    read_hotel_directory,
    locate,
    filter_valid_temperatures,
)
from staycast.sources.inputs import ensure_min_parallelism, stream_table
from staycast.sources.ledger import Ledger
from staycast.sources.scratch import materialize, output_folder
from staycast.sources.table import LoadId
from staycast.streaming.batches import Progress
from staycast.streaming.enrichment import open_feeds

_CURRENT_READING_ORDER = ["weather_date", "precision", "sent_at", "reading_id"]


def open_archive_stream(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, HotelIndex]:
    """Return a stream of typed readings and a static index of the current hotel directory."""
    hotels = materialize(
        read_hotel_directory(spark, data_dir).select("hotel_id", "hotel_geohash")
    )
    return (
        stream_table(spark, data_dir, "weather_readings"),
        HotelIndex.of(hotels).for_streaming(),
    )


def daily_weather_ledger(spark: SparkSession, path: str) -> Ledger:
    """Return a ledger of mergeable temperature summaries per hotel id and day."""

    def merge_by_hotel_day(summaries: DataFrame) -> DataFrame:
        best_precision = F.max("best_precision").alias("best_precision")
        return summaries.groupBy("hotel_id", "weather_date").agg(
            *temperatures.summary_merge_aggregates(), best_precision
        )

    return Ledger(spark, path, merge_by_hotel_day, sort_by=["weather_date"])


def start_daily_weather(
    records: DataFrame, index: HotelIndex, ledger: Ledger, progress: Progress
) -> StreamingQuery:
    """Aggregate each micro-batch of raw records into a :func:`daily_weather_ledger`, which is the only state.

    Each batch is pre-aggregated per cell before it is joined to the hotels.
    """

    def write_batch(batch_df: DataFrame, load_id: LoadId) -> None:
        decoded = evaluate_once(
            drop_invalid(decode_weather(ensure_min_parallelism(batch_df))),
            "wthr_date",
            "avg_tmpr_c",
        )
        readings = decoded.withColumn(
            "weather_date", dates.parse_strict_date("wthr_date")
        )
        cell_summaries = (
            index.resolve(filter_valid_temperatures(readings))
            .groupBy("cell", "weather_date", F.col("precision").alias("best_precision"))
            .agg(*temperatures.summary_aggregates())
        )
        cell_summaries, entries = index.with_entries(cell_summaries)
        hotel_ids = Lookup(
            entries.rows.select("cell", "hotel_id").dropna().distinct(), entries.size
        )
        ledger.add(hotel_ids.attach(cell_summaries, ["cell"]), load_id)

    return progress.start_batches(records, write_batch)


def stream_hotel_daily_weather(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain a table of weather per hotel id and day from the raw stream."""
    out_dir = f"{output_folder(spark, out_dir)}/live_daily_weather"
    ledger = daily_weather_ledger(spark, f"{out_dir}/table")
    records, index = open_feeds(spark, data_dir)
    start_daily_weather(
        records, index, ledger, Progress(f"{out_dir}/progress", interval)
    ).awaitTermination()
    return temperatures.with_mean(ledger.read())


def current_weather_ledger(spark: SparkSession, path: str) -> Ledger:
    """Return a ledger of each hotel's current reading: latest date, then highest precision, then latest ``sent_at``."""
    return Ledger(
        spark,
        path,
        lambda df: get_latest_records(df, ["hotel_id"], _CURRENT_READING_ORDER),
        sort_by=["hotel_id"],
    )


def start_current_weather(
    readings: DataFrame, index: HotelIndex, ledger: Ledger, progress: Progress
) -> StreamingQuery:
    """Keep a :func:`current_weather_ledger` up to date.

    Only a batch's top-ranked reading per cell can become a hotel's current reading, so only that one is fanned out.
    """

    def write_batch(batch_df: DataFrame, load_id: LoadId) -> None:
        resolved = index.resolve(filter_valid_temperatures(locate(batch_df))).select(
            "cell", *_CURRENT_READING_ORDER, "avg_tmpr_c"
        )
        latest_per_cell, entries = index.with_entries(
            get_latest_records(resolved, ["cell"], _CURRENT_READING_ORDER)
        )
        ledger.add(
            entries.attach(latest_per_cell, ["cell"]).select(
                "hotel_id", *_CURRENT_READING_ORDER, "avg_tmpr_c"
            ),
            load_id,
        )

    return progress.start_batches(readings, write_batch)


def stream_hotel_current_weather(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain each hotel's most recent weather from a stream; a late reading never overwrites a newer day."""
    out_dir = f"{output_folder(spark, out_dir)}/current_weather"
    ledger = current_weather_ledger(spark, f"{out_dir}/table")
    readings, index = open_archive_stream(spark, data_dir)
    start_current_weather(
        readings, index, ledger, Progress(f"{out_dir}/progress", interval)
    ).awaitTermination()
    return ledger.read().select(
        "hotel_id", "reading_id", "weather_date", "precision", "avg_tmpr_c"
    )


def day_changes_ledger(spark: SparkSession, path: str) -> Ledger:
    """Return a ledger of the latest day-over-day temperature comparison per cell and day."""
    return Ledger(
        spark,
        path,
        lambda df: get_latest_records(df, ["cell", "weather_date"], ["revision"]),
        ["weather_date"],
    )


def start_day_changes(
    readings: DataFrame, index: HotelIndex, ledger: Ledger, progress: Progress
) -> StreamingQuery:
    """Keep a :func:`day_changes_ledger` up to date for the cells that match hotels.

    Each reading is exploded into two rows: the current value for its own day and the previous value for
    the next. A late or corrected reading therefore updates both comparisons, and revises or retracts alerts.
    """
    comparisons = (
        index.resolve(filter_valid_temperatures(locate(readings)))
        .selectExpr("*", "explode(array(0, 1)) AS days_ago")
        .groupBy("geohash", F.expr("date_add(weather_date, days_ago) AS weather_date"))
        .agg(
            F.expr(
                "max(IF(days_ago = 1, struct(sent_at, reading_id, avg_tmpr_c), NULL)).avg_tmpr_c AS previous_c"
            ),
            F.expr(
                "max(IF(days_ago = 0, struct(sent_at, reading_id, avg_tmpr_c), NULL)).avg_tmpr_c AS current_c"
            ),
        )
        .filter("previous_c IS NOT NULL AND current_c IS NOT NULL")
    )

    def write_batch(updates_df: DataFrame, load_id: LoadId) -> None:
        with_hotel_counts = index.narrowed_to(updates_df).with_hotel_count(
            index.resolve(updates_df)
        )
        columns = [
            "geohash AS cell",
            "weather_date",
            "previous_c",
            "current_c",
            "hotel_count",
        ]
        ledger.add(
            with_hotel_counts.selectExpr(*columns, f"{ledger.revision()} AS revision"),
            load_id,
            folded=True,
        )

    return progress.start_stateful_batches(comparisons, write_batch, "update")


def stream_temperature_jumps(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_change_c: float = 8.0,
    interval: str | None = None,
) -> DataFrame:
    """Report day-over-day temperature changes larger than ``max_change_c`` in cells that match hotels."""
    out_dir = f"{output_folder(spark, out_dir)}/temperature_jumps"
    ledger = day_changes_ledger(spark, f"{out_dir}/table")
    readings, index = open_archive_stream(spark, data_dir)
    start_day_changes(
        readings, index, ledger, Progress(f"{out_dir}/progress", interval)
    ).awaitTermination()
    return (
        ledger.read()
        .filter(F.expr("abs(current_c - previous_c)") > max_change_c)
        .drop("revision")
    )
