"""Aggregations of the weather readings matched to hotels, by day, month and destination."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from staycast.functions import dates
from staycast.operators import temperatures
from staycast.operators.homes import (
    get_home_cells,
    aggregate_readings_by_home,
    fan_out_to_hotels,
    with_home,
)
from staycast.operators.joins import Lookup
from staycast.operators.matching import expand_prefixes, get_matched_readings
from staycast.sources.archive import read_hotel_directory, temperature_readings
from staycast.sources.scratch import materialize, output_folder
from staycast.sources.table import Table

_HOME_DATE_KEYS = ("home", "weather_date")


def _home_date_window() -> WindowSpec:
    return Window.partitionBy("home").orderBy(F.unix_date("weather_date"))


def _select_highest_precision(
    stats_by_precision: DataFrame, *columns: str
) -> DataFrame:
    """Select the given columns from the highest-precision row for each home cell and day."""
    aggregates = (F.max_by(name, "precision").alias(name) for name in columns)
    return stats_by_precision.groupBy(*_HOME_DATE_KEYS).agg(
        F.max("precision").alias("precision"), *aggregates
    )


def hotel_daily_weather(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write one temperature summary per hotel and day, using that day's highest-precision matches."""
    readings = temperature_readings(spark, data_dir)
    hotels = read_hotel_directory(spark, data_dir)
    stats_by_precision = aggregate_readings_by_home(
        readings, hotels, ["weather_date"], *temperatures.summary_aggregates()
    )
    daily_stats = _select_highest_precision(
        temperatures.with_mean(stats_by_precision),
        "readings",
        "mean_c",
        "min_c",
        "max_c",
    )
    table = Table(
        spark,
        f"{output_folder(spark, out_dir)}/hotel_daily_weather",
        partition_by="weather_date",
    )
    table.replace(fan_out_to_hotels(daily_stats, hotels))
    return table.read()


def hotel_side_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each hotel's daily readings from its highest-precision cell with data, regardless of other hotels."""
    readings = temperature_readings(spark, data_dir)
    hotels = read_hotel_directory(spark, data_dir)
    stats_by_precision = temperatures.build_summary_pyramid(readings).join(
        get_home_cells(hotels), "cell"
    )
    return fan_out_to_hotels(
        _select_highest_precision(stats_by_precision, "readings", "mean_c"), hotels
    )


def hotel_rolling_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each hotel's daily mean temperature and its rolling average over seven calendar days."""
    readings = temperature_readings(spark, data_dir)
    hotels = read_hotel_directory(spark, data_dir)
    stats_by_precision = aggregate_readings_by_home(
        readings, hotels, ["weather_date"], *temperatures.summary_aggregates()
    )
    daily_stats = temperatures.with_mean(
        stats_by_precision.groupBy(*_HOME_DATE_KEYS).agg(
            *temperatures.summary_merge_aggregates()
        )
    )
    seven_day_window = _home_date_window().rangeBetween(-6, 0)
    rolling_stats = daily_stats.select(
        *_HOME_DATE_KEYS,
        "mean_c",
        F.count("*").over(seven_day_window).cast("int").alias("days_7"),
        F.avg("mean_c").over(seven_day_window).alias("mean_7_c"),
    )
    return fan_out_to_hotels(rolling_stats, hotels)


def hotel_weather_gaps(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2023, 5, 1),
    last_day: date = date(2023, 7, 31),
) -> DataFrame:
    """Find the date ranges within the reporting period in which a hotel has no matched readings."""
    readings = temperature_readings(spark, data_dir)
    hotels = read_hotel_directory(spark, data_dir)
    period_readings = readings.filter(
        F.col("wthr_date").between(first_day.isoformat(), last_day.isoformat())
    )
    # A sentinel row on the day after the period closes each home cell's trailing gap.
    sentinel_rows = (
        with_home(hotels).select("home", F.lit(last_day + timedelta(days=1))).distinct()
    )
    gap_start = F.coalesce(
        F.date_add(F.lag("weather_date").over(_home_date_window()), 1), F.lit(first_day)
    )
    gaps = (
        aggregate_readings_by_home(
            period_readings, hotels, ["weather_date"], F.count("*")
        )
        .select(*_HOME_DATE_KEYS)
        .union(sentinel_rows)
        .select(
            "home",
            gap_start.alias("gap_start"),
            F.date_sub("weather_date", 1).alias("gap_end"),
        )
        .withColumn("days", F.datediff("gap_end", "gap_start") + 1)
        .filter("days > 0")
    )
    return fan_out_to_hotels(gaps, hotels)


def hotel_warm_spells(
    spark: SparkSession, data_dir: str, warm_c: float = 25.0, min_days: int = 3
) -> DataFrame:
    """Find each hotel's runs of consecutive days with a matched reading of at least ``warm_c``."""
    hotels = read_hotel_directory(spark, data_dir)
    warm_readings = temperature_readings(spark, data_dir).filter(
        F.col("avg_tmpr_c") >= warm_c
    )
    # Gaps and islands: the date minus its dense rank is constant within a run of consecutive days.
    run_id = F.unix_date("weather_date") - F.dense_rank().over(_home_date_window())
    spells = (
        aggregate_readings_by_home(
            warm_readings, hotels, ["weather_date"], F.max("avg_tmpr_c").alias("peak_c")
        )
        .withColumn("run", run_id)
        .groupBy("home", "run")
        .agg(
            F.min("weather_date").alias("spell_start"),
            F.max("weather_date").alias("spell_end"),
            F.expr("datediff(max(weather_date), min(weather_date)) + 1 AS days"),
            F.max("peak_c").alias("peak_c"),
        )
        .filter(F.col("days") >= min_days)
    )
    return fan_out_to_hotels(spells.drop("run"), hotels)


def _monthly_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return temperature_readings(spark, data_dir).withColumn(
        "year_month", dates.year_month("weather_date")
    )


def top_hotels_by_temperature_swing(
    spark: SparkSession, data_dir: str, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` hotels with the widest range of matched temperatures, per country and month."""
    hotels = read_hotel_directory(spark, data_dir)
    temperature_ranges = (
        aggregate_readings_by_home(
            _monthly_readings(spark, data_dir),
            hotels,
            ["year_month"],
            *temperatures.summary_aggregates(),
        )
        .groupBy("home", "year_month")
        .agg(*temperatures.summary_merge_aggregates())
        .selectExpr(
            "home", "year_month", "min_c", "max_c", "round(max_c - min_c, 1) AS swing_c"
        )
    )
    # Spark applies the top-N limit within each task before the shuffle, so large countries don't cause skew.
    rank_window = Window.partitionBy("country", "year_month").orderBy(
        F.desc("swing_c"), "hotel_id"
    )
    return (
        fan_out_to_hotels(
            temperature_ranges, hotels.filter(F.isnotnull("country")), "country"
        )
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .select(
            "country", "year_month", "place", "hotel_id", "min_c", "max_c", "swing_c"
        )
    )


def _destination_levels() -> Column:
    """Expand each hotel row into three destination rollup levels: city, country and world."""
    scopes = "'city', country, city, 'country', country, NULL, 'world', NULL, NULL"
    return F.expr(f"stack(3, {scopes}) AS (scope, country, city)")


def destination_monthly_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly weather at city, country and world level, counting each reading and hotel once per group.

    Each reading is matched through exactly one cell and each hotel has exactly one home cell, so both
    distinct counts reduce to sums over the destination's cells and home cells.
    """
    hotels = read_hotel_directory(spark, data_dir)
    destination_keys = ["scope", "country", "city"]
    monthly_cell_stats = materialize(
        get_matched_readings(_monthly_readings(spark, data_dir), hotels)
        .groupBy("cell", "year_month")
        .agg(F.count("*").alias("readings"), F.sum("avg_tmpr_c").alias("sum_c"))
    )
    destination_cells = (
        expand_prefixes(hotels).select("cell", _destination_levels()).distinct()
    )
    hotel_counts = (
        with_home(hotels)
        .select("home", _destination_levels())
        .groupBy("home", *destination_keys)
        .count()
    )
    home_months = (
        monthly_cell_stats.join(get_home_cells(hotels), "cell")
        .select("home", "year_month")
        .distinct()
    )
    return temperatures.with_mean(
        Lookup(destination_cells)
        .attach(monthly_cell_stats, ["cell"])
        .unionByName(
            Lookup(hotel_counts).attach(home_months, ["home"]), allowMissingColumns=True
        )
        .groupBy(*destination_keys, "year_month")
        .agg(
            F.sum("count").alias("hotel_count"),
            F.sum("readings").alias("readings"),
            F.sum("sum_c").alias("sum_c"),
        )
    )
