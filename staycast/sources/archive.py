"""Readers and validity filters for the typed weather archive and the hotel directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staycast.functions import dates, geohash
from staycast.functions.evaluation import evaluate_once
from staycast.functions.numbers import is_finite
from staycast.sources.inputs import read_table


def _non_null_geohash(length: int) -> Column:
    """Encode valid coordinates as a non-nullable geohash, so joins do not recompute it for a null check."""
    return F.coalesce(geohash.encode("lat", "lng", length), F.lit(""))


def locate(readings: DataFrame, length: int = 5) -> DataFrame:
    """Keep readings with valid coordinates, and add ``geohash`` and ``weather_date`` (null if the date is invalid)."""
    return readings.filter(geohash.has_valid_coordinates("lat", "lng")).withColumns(
        {
            "geohash": _non_null_geohash(length),
            "weather_date": dates.parse_strict_date("wthr_date"),
        }
    )


def filter_valid_dates(readings: DataFrame) -> DataFrame:
    """Filter the output of :func:`locate` to readings with a valid date."""
    return evaluate_once(readings, "weather_date").filter(F.isnotnull("weather_date"))


def filter_valid_temperatures(readings: DataFrame) -> DataFrame:
    """Filter the output of :func:`locate` to readings with a valid date and a finite temperature."""
    return filter_valid_dates(readings.filter(is_finite("avg_tmpr_c")))


def located_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return archived readings with valid coordinates."""
    return locate(read_table(spark, data_dir, "weather_readings"))


def dated_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return archived readings with valid coordinates and a valid date."""
    return filter_valid_dates(located_readings(spark, data_dir))


def temperature_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return archived readings with valid coordinates, a valid date and a finite temperature."""
    return filter_valid_temperatures(located_readings(spark, data_dir))


def aggregate_sites(readings: DataFrame) -> DataFrame:
    """Count ``readings`` per distinct location and add its ``geohash``. Expects valid coordinates."""
    return (
        readings.groupBy("lat", "lng")
        .agg(F.count("*").alias("readings"))
        .withColumn("geohash", _non_null_geohash(5))
    )


def daily_cell_means(readings: DataFrame) -> DataFrame:
    """Compute the mean ``temperature_c`` per 5-character ``cell`` and ``weather_date``."""
    by_day = readings.groupBy(F.col("geohash").alias("cell"), "weather_date")
    return by_day.agg(F.avg("avg_tmpr_c").alias("temperature_c"))


def read_hotel_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all hotels, renaming the stored geohash to ``hotel_geohash``."""
    return read_table(spark, data_dir, "hotels").withColumnRenamed(
        "geohash", "hotel_geohash"
    )


def located_hotels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hotels with valid coordinates."""
    return read_hotel_directory(spark, data_dir).filter(
        geohash.has_valid_coordinates("latitude", "longitude")
    )
