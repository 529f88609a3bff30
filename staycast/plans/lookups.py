"""Strategies for joining the weather archive to the hotel directory by geohash cell."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staycast.functions import geohash
from staycast.functions.evaluation import evaluate_once
from staycast.operators.joins import Lookup
from staycast.operators.matching import (
    PRECISION_LEVELS,
    HotelIndex,
    expand_prefixes,
    group_by_cell,
    hotel_id_list,
    geohash_prefixes,
)
from staycast.operators.ordered import with_cumulative_weights
from staycast.sources.archive import (
    read_hotel_directory,
    locate,
    located_hotels,
    located_readings,
)
from staycast.sources.inputs import read_table, ensure_min_parallelism

FINE_LEVELS = (7, 6, 5, 4, 3)

# Search order for the neighbor lookup, as (geohash length, whether to search adjacent cells).
NEIGHBOR_ATTEMPTS = ((5, False), (5, True), (4, False), (4, True), (3, False))


def with_geohash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading's geohash at lengths 5 and 9, or null if its coordinates are invalid."""
    return (
        read_table(spark, data_dir, "weather_readings")
        .withColumn("geohash_9", geohash.encode("lat", "lng", 9))
        .select(
            "reading_id", F.substring("geohash_9", 1, 5).alias("geohash"), "geohash_9"
        )
    )


def index_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index each hotel by its full geohash and its 4- and 3-character prefixes."""
    return expand_prefixes(
        read_hotel_directory(spark, data_dir).select("hotel_id", "hotel_geohash")
    )


def hotels_by_cell(
    spark: SparkSession, data_dir: str, chunk_size: int = 1_000
) -> DataFrame:
    """Return each non-empty cell's hotel count and all of its hotel ids, split into numbered chunks."""
    entries = index_entries(spark, data_dir).selectExpr("cell", "hotel_id", "1 AS one")
    return (
        with_cumulative_weights(entries, ["cell"], "hotel_id", "one")
        .groupBy(
            "cell",
            F.expr(f"(running - 1) DIV {chunk_size} AS chunk"),
            F.col("total").alias("hotel_count"),
        )
        .agg(hotel_id_list())
    )


def archive_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each archived reading to the hotels in its highest-precision non-empty cell, one row per pair."""
    index = HotelIndex.of(
        read_hotel_directory(spark, data_dir).select("hotel_id", "hotel_geohash")
    )
    readings = located_readings(spark, data_dir).select("reading_id", "geohash")
    return index.match(ensure_min_parallelism(readings)).select(
        "reading_id", "hotel_id", "precision"
    )


def _with_hotel_lists(readings: DataFrame, entries: DataFrame) -> DataFrame:
    """Add hotel counts and ids to the readings, aggregating once per cell and skipping cells with no readings."""
    matched_entries = entries.join(
        readings.select("cell").distinct(), "cell", "left_semi"
    )
    enriched = Lookup.stored(group_by_cell(matched_entries)).attach(
        readings, ["cell"], "left"
    )
    return enriched.select(*readings.columns, "hotel_count", "hotel_ids").fillna(
        {"hotel_count": 0, "hotel_ids": ""}
    )


def cell_lookup(spark: SparkSession, data_dir: str, length: int = 4) -> DataFrame:
    """Look up each reading's hotels by a fixed-length geohash prefix, keeping unmatched readings."""
    readings = locate(read_table(spark, data_dir, "weather_readings"), length)
    entries = read_hotel_directory(spark, data_dir).select(
        "hotel_id", F.substring("hotel_geohash", 1, length).alias("cell")
    )
    return _with_hotel_lists(
        readings.selectExpr("reading_id", "geohash AS cell"),
        entries.filter(geohash.is_valid_geohash("cell", length)),
    )


def fallback_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per reading, listing the hotels in its highest-precision non-empty cell.

    Unmatched readings are kept, with the last cell tried and no hotels.
    """
    index = HotelIndex.of(read_hotel_directory(spark, data_dir))
    resolved = (
        index.resolve(
            located_readings(spark, data_dir).select("reading_id", "geohash"),
            keep_misses=True,
        )
        .fillna({"precision": min(PRECISION_LEVELS)})
        .withColumn("cell", F.left("geohash", "precision"))
    )
    return _with_hotel_lists(
        resolved,
        index.entries.rows.filter(
            geohash.is_valid_geohash("cell", longest=max(PRECISION_LEVELS))
        ),
    )


def match_first_attempt(
    readings: DataFrame, attempts: DataFrame, entries: DataFrame
) -> DataFrame:
    """Join each reading to the hotels found by its first successful lookup attempt.

    ``attempts`` holds a few candidate cells per distinct ``geohash``, ranked by ``attempt``. The
    attempt is selected per geohash, so the readings are joined only once.
    """
    hotel_lookup = Lookup(entries)
    candidates = Lookup(entries.select("cell").distinct(), hotel_lookup.size).attach(
        attempts, ["cell"], costly=True
    )
    first_attempt = F.min("attempt").over(Window.partitionBy("geohash"))
    selected = (
        candidates.withColumn("first", first_attempt)
        .filter("attempt = first")
        .drop("attempt", "first")
    )
    matches = Lookup.stored(
        hotel_lookup.attach(selected, ["cell"], costly=True)
    ).attach(readings, ["geohash"])
    return matches.withColumn("precision", F.length("cell"))


def fallback_custom_levels(
    spark: SparkSession, data_dir: str, levels: Sequence[int] = FINE_LEVELS
) -> DataFrame:
    """Run the fallback match at higher precisions, so readings in dense areas match only the closest hotels.

    The stored hotel geohashes are too coarse for this, so they are recomputed from coordinates.
    """
    levels = sorted(set(levels), reverse=True)
    readings = locate(
        read_table(spark, data_dir, "weather_readings"), levels[0]
    ).select("reading_id", "geohash")
    hotels = located_hotels(spark, data_dir).withColumn(
        "geohash", geohash.encode("latitude", "longitude", levels[0])
    )
    cells = geohash_prefixes("geohash", levels)
    attempts = (
        readings.select("geohash")
        .distinct()
        .select("geohash", F.posexplode(cells).alias("attempt", "cell"))
    )
    entries = hotels.select("hotel_id", F.explode(cells).alias("cell"))
    matches = match_first_attempt(ensure_min_parallelism(readings), attempts, entries)
    return matches.select("reading_id", "hotel_id", "precision", "cell")


def neighbor_attempts(geohashes: DataFrame) -> DataFrame:
    """Generate the neighbor lookup's candidate cells for each geohash.

    Neighbors are found by offsetting a point in the cell by one cell size. Offsets wrap around the
    antimeridian; an offset past a pole is out of range and yields no cell.
    """
    offsets = [
        f"({attempt}, {length}, {adjacent}, {lat_step * height!r}D, {lng_step * width!r}D)"
        for attempt, (length, adjacent) in enumerate(NEIGHBOR_ATTEMPTS)
        for height, width in [geohash.cell_size(length)]
        for lat_step in (-1, 0, 1)
        for lng_step in (-1, 0, 1)
        if bool(lat_step or lng_step) == adjacent
    ]
    points = (
        evaluate_once(geohashes, **geohash.bounds("geohash"))
        .selectExpr(
            "*",
            f"inline(array({', '.join(offsets)})) AS (attempt, length, adjacent, up, across)",
        )
        .selectExpr(
            "*",
            "(south + north) / 2 + up AS lat",
            "pmod((west + east) / 2 + across + 180, 360) - 180 AS lng",
        )
    )
    candidates = evaluate_once(
        evaluate_once(points, "lat", "lng"),
        cell=F.left(geohash.encode("lat", "lng"), "length"),
    )
    return candidates.select("geohash", "attempt", "adjacent", "cell")


def neighbor_cell_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match readings to hotels, searching adjacent cells before falling back to a lower precision."""
    readings = located_readings(spark, data_dir).select("reading_id", "geohash")
    attempts = neighbor_attempts(readings.select("geohash").distinct())
    matches = match_first_attempt(
        ensure_min_parallelism(readings),
        attempts,
        index_entries(spark, data_dir).select("cell", "hotel_id"),
    )
    return matches.select("reading_id", "hotel_id", "cell", "precision", "adjacent")
