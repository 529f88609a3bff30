"""Aggregate weather per hotel without fanning out individual readings.

A hotel's readings depend only on its *home* cell: the finest cell in which readings can match it.
Readings are therefore pre-aggregated per matched cell, combined per home cell, and joined to hotels
last. A cell contains at most about a thousand home cells, each with one row per date, so neither
a high hotel density nor a high-volume weather station causes skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staycast.operators.joins import Lookup
from staycast.operators.matching import (
    enclosing_cells,
    is_indexable,
    get_matched_readings,
)
from staycast.session import shuffle_partitions

# Sentinel home cell for hotels that no reading can match.
NO_HOME = ""


def with_home(hotels: DataFrame) -> DataFrame:
    """Add ``home``. Only a 5-character geohash can equal a reading's, so others use their 4-character prefix."""
    home = (
        F.when(F.length("hotel_geohash") == 5, F.col("hotel_geohash"))
        .when(is_indexable("hotel_geohash"), F.substring("hotel_geohash", 1, 4))
        .otherwise(NO_HOME)
    )
    return hotels.withColumn("home", home)


def get_home_cells(hotels: DataFrame) -> DataFrame:
    """Return one row per ``home`` and enclosing ``cell``."""
    return (
        with_home(hotels)
        .select("home")
        .distinct()
        .withColumn("cell", F.explode(enclosing_cells("home")))
    )


def aggregate_readings_by_home(
    readings: DataFrame, hotels: DataFrame, keys: list[str], *aggregates: Column
) -> DataFrame:
    """Aggregate the readings matched to each ``home``, grouped by ``precision`` and ``keys``."""
    cell_aggregates = (
        get_matched_readings(readings, hotels)
        .groupBy("cell", "precision", *keys)
        .agg(*aggregates)
    )
    return cell_aggregates.join(get_home_cells(hotels), "cell").drop("cell")


def fan_out_to_hotels(
    home_aggregates: DataFrame, hotels: DataFrame, *hotel_columns: str
) -> DataFrame:
    """Join each home cell's rows to all its hotels, repartitioning by ``hotel_id`` to avoid skew in dense areas."""
    hotel_homes = with_home(hotels).select("home", "hotel_id", *hotel_columns)
    repartitioned = hotel_homes.repartition(
        shuffle_partitions(hotels.sparkSession), "hotel_id"
    )
    value_columns = [name for name in home_aggregates.columns if name != "home"]
    return (
        Lookup.stored(home_aggregates)
        .attach(repartitioned, ["home"])
        .select("hotel_id", *hotel_columns, *value_columns)
    )
