"""Weather stream monitoring: match rates, late readings and sender outages.

These results accept arbitrarily late records, so their state cannot be evicted by a watermark. The ledgers
are the only state, and each micro-batch appends only its own counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from staycast.functions import dates
from staycast.functions.evaluation import evaluate_once
from staycast.operators.decoding import decode_weather, drop_invalid
from staycast.operators.joins import Lookup
from staycast.operators.matching import HotelIndex, count_by_cell
from staycast.sources.inputs import ensure_min_parallelism, stream_table
from staycast.sources.ledger import Ledger
from staycast.sources.records import Feed, Folder
from staycast.sources.scratch import cached, output_folder
from staycast.sources.table import LoadId
from staycast.streaming.batches import Progress
from staycast.streaming.enrichment import open_feeds

_RATE_COUNT_COLUMNS = ["records", "valid", "matched", "forecasts"]


def match_rate_ledger(spark: SparkSession, path: str) -> Ledger:
    """Return a ledger that counts records, valid records, matches and forecasts per window."""
    totals = [F.sum(name).alias(name) for name in _RATE_COUNT_COLUMNS]
    return Ledger(
        spark,
        path,
        lambda df: df.groupBy("window_start").agg(*totals),
        sort_by=["window_start"],
    )


def start_match_rates(
    records: DataFrame,
    index: HotelIndex,
    ledger: Ledger,
    progress: Progress,
    window: str,
    slide: str,
) -> StreamingQuery:
    """Aggregate counts per sliding window of ``sent_at`` into a :func:`match_rate_ledger`.

    Each batch is pre-aggregated per cell and slide interval, so a hot cell is one row per interval
    in the join with the hotels. The window must be a multiple of the slide.
    """

    def write_batch(batch_df: DataFrame, load_id: LoadId) -> None:
        slide_counts = (
            index.resolve(
                decode_weather(ensure_min_parallelism(batch_df)).select(
                    "sent_at", "geohash"
                ),
                keep_misses=True,
            )
            .groupBy("cell", F.window("sent_at", slide)["start"].alias("slide_start"))
            .agg(
                F.count("*").alias("records"),
                F.count("geohash").alias("valid"),
                F.count("cell").alias("matched"),
            )
        )
        slide_counts, entries = index.with_entries(slide_counts)
        window_counts = (
            Lookup(count_by_cell(entries.rows), entries.size)
            .attach(slide_counts, ["cell"], "left")
            .withColumn("forecasts", F.expr("matched * coalesce(hotel_count, 0)"))
            .select(
                F.window("slide_start", window, slide)["start"].alias("window_start"),
                *_RATE_COUNT_COLUMNS,
            )
        )
        ledger.add(window_counts, load_id)

    return progress.start_batches(records, write_batch)


def stream_match_rate_windows(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    window: str = "1 hour",
    slide: str = "15 minutes",
    interval: str | None = None,
) -> DataFrame:
    """Monitor the enrichment with sliding windows of input volume, match rate and output volume."""
    out_dir = f"{output_folder(spark, out_dir)}/match_rates"
    ledger = match_rate_ledger(spark, f"{out_dir}/table")
    progress = Progress(f"{out_dir}/progress", interval)
    records, index = open_feeds(spark, data_dir)
    start_match_rates(
        records, index, ledger, progress, window, slide
    ).awaitTermination()
    return ledger.read().withColumn("match_rate", F.try_divide("matched", "valid"))


def late_readings_ledger(spark: SparkSession, path: str) -> Ledger:
    """Return a ledger of late-reading statistics per cell and day."""

    def merge_by_cell_day(df: DataFrame) -> DataFrame:
        return df.groupBy("cell", "weather_date").agg(
            F.sum("late_readings").alias("late_readings"),
            F.max("max_days_late").alias("max_days_late"),
            F.max("last_sent_at").alias("last_sent_at"),
        )

    return Ledger(spark, path, merge_by_cell_day, sort_by=["weather_date"])


def start_late_readings(
    records: DataFrame, ledger: Ledger, side_output: Feed, progress: Progress
) -> StreamingQuery:
    """Count late readings in a :func:`late_readings_ledger`, and append them unchanged to ``side_output``.

    A reading is due on the day after its weather date.
    """

    def write_batch(batch_df: DataFrame, load_id: LoadId) -> None:
        readings = evaluate_once(
            drop_invalid(decode_weather(ensure_min_parallelism(batch_df))),
            weather_date=dates.parse_strict_date("wthr_date"),
        )
        days_late = F.datediff(dates.to_utc_date("sent_at"), "weather_date") - 1
        with_days_late = readings.select(
            *batch_df.columns, "geohash", "weather_date", days_late.alias("days_late")
        )
        with cached(with_days_late.filter("days_late >= 1")) as late_readings:
            side_output.append(late_readings.select(*batch_df.columns), str(load_id))
            counts = late_readings.selectExpr(
                "geohash AS cell",
                "weather_date",
                "1L AS late_readings",
                "days_late AS max_days_late",
                "sent_at AS last_sent_at",
            )
            ledger.add(counts, load_id)

    return progress.start_batches(records, write_batch)


def stream_late_readings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Report which cells and past days received late readings, so that their weather can be reprocessed."""
    out_dir = f"{output_folder(spark, out_dir)}/late_readings"
    ledger = late_readings_ledger(spark, f"{out_dir}/table")
    side_output = Folder(f"{out_dir}/records")
    records = stream_table(spark, data_dir, "weather_records")
    start_late_readings(
        records, ledger, side_output, Progress(f"{out_dir}/progress", interval)
    ).awaitTermination()
    return ledger.read()


def merge_sessions(sessions: DataFrame, max_gap_hours: int) -> DataFrame:
    """Merge each sender's sessions that overlap or are at most ``max_gap_hours`` apart."""
    duration_seconds_sql = (
        "(unix_micros(last_sent_at) - unix_micros(first_sent_at)) * 0.000001"
    )
    gap_duration = F.make_interval(
        hours=F.lit(max_gap_hours), secs=F.expr(duration_seconds_sql)
    )
    return (
        sessions.groupBy("key", F.session_window("first_sent_at", gap_duration))
        .agg(
            F.min("first_sent_at").alias("first_sent_at"),
            F.max("last_sent_at").alias("last_sent_at"),
            F.sum("records").alias("records"),
        )
        .drop("session_window")
    )


def session_ledger(spark: SparkSession, path: str, max_gap_hours: int) -> Ledger:
    """Return a ledger of each sender's sessions. A late record can merge two sessions."""
    return Ledger(
        spark,
        path,
        lambda sessions: merge_sessions(sessions, max_gap_hours),
        sort_by=["key"],
    )


def start_sender_sessions(
    records: DataFrame, ledger: Ledger, progress: Progress, max_gap_hours: int
) -> StreamingQuery:
    """Keep a :func:`session_ledger` up to date."""

    def write_batch(batch_df: DataFrame, load_id: LoadId) -> None:
        # Records in the same tumbling window of max_gap_hours always share a session, so even the
        # highest-volume sender is reduced to one row per window before its sessions are merged.
        partial_sessions = (
            batch_df.filter("key <> ''")
            .groupBy("key", F.window("sent_at", f"{max_gap_hours} hours"))
            .agg(
                F.min("sent_at").alias("first_sent_at"),
                F.max("sent_at").alias("last_sent_at"),
                F.count("*").alias("records"),
            )
        )
        ledger.add(partial_sessions, load_id)

    return progress.start_batches(records, write_batch)


def stream_sender_sessions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_gap_hours: int = 36,
    interval: str | None = None,
) -> DataFrame:
    """Sessionize each sender's records to expose outages."""
    out_dir = f"{output_folder(spark, out_dir)}/sender_sessions"
    ledger = session_ledger(spark, f"{out_dir}/table", max_gap_hours)
    progress = Progress(f"{out_dir}/progress", interval)
    records = stream_table(spark, data_dir, "weather_records")
    start_sender_sessions(records, ledger, progress, max_gap_hours).awaitTermination()
    return ledger.read()
