"""Jobs that match readings to hotels by actual distance instead of by shared geohash cell.

Searches run on distinct locations, so a site that reports every day is queried only once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staycast.functions import geohash
from staycast.operators.joins import Lookup
from staycast.operators.matching import (
    enclosing_cells,
    build_occupancy_index,
    resolve_cells,
)
from staycast.operators.proximity import PlaceIndex
from staycast.session import shuffle_partitions
from staycast.sources.archive import (
    read_hotel_directory,
    located_hotels,
    located_readings,
    aggregate_sites,
    temperature_readings,
)
from staycast.sources.inputs import ensure_min_parallelism
from staycast.sources.scratch import materialize

SITE_COLUMNS = ["lat", "lng"]
HOTEL_LOCATION_COLUMNS = ["latitude", "longitude"]

# Distances are clamped to this minimum so that a site at the hotel's location does not get infinite weight.
MIN_WEIGHTING_DISTANCE_KM = 0.1

# Interpolation needs most locations near a site anyway, so smaller grid cubes would only add rows to the search.
_INTERPOLATION_LEAF_SIZE = 50_000


def find_nearest_hotels(
    sites: DataFrame, hotels: DataFrame, radius_km: float
) -> DataFrame:
    """Find each site's nearest hotel within the radius, breaking ties by lowest hotel ID."""
    deduplicated_hotels = hotels.groupBy(*HOTEL_LOCATION_COLUMNS).agg(
        F.min("hotel_id").alias("hotel_id"),
        F.min_by("hotel_geohash", "hotel_id").alias("hotel_geohash"),
    )
    return PlaceIndex(deduplicated_hotels, radius_km, tie_break=["hotel_id"]).nearest(
        sites, 1
    )


def _join_to_readings(
    site_matches: DataFrame, readings: DataFrame, how: str
) -> DataFrame:
    match_lookup = Lookup.stored(
        site_matches.select(*SITE_COLUMNS, "hotel_id", "distance_km")
    )
    return match_lookup.attach(
        ensure_min_parallelism(readings.select("reading_id", *SITE_COLUMNS)),
        SITE_COLUMNS,
        how,
    ).drop(*SITE_COLUMNS)


def nearest_hotel(
    spark: SparkSession, data_dir: str, radius_km: float = 150.0
) -> DataFrame:
    """Return each reading's nearest hotel (null if none is within the radius), which cell matching only approximates."""
    readings = located_readings(spark, data_dir)
    nearest = find_nearest_hotels(
        readings.select(*SITE_COLUMNS).distinct(),
        located_hotels(spark, data_dir),
        radius_km,
    )
    return _join_to_readings(nearest, readings, "left")


def hotels_within_radius(
    spark: SparkSession, data_dir: str, radius_km: float = 5.0
) -> DataFrame:
    """Match each reading to all hotels within a fixed distance."""
    readings = located_readings(spark, data_dir)
    hotel_index = PlaceIndex(
        located_hotels(spark, data_dir).select("hotel_id", *HOTEL_LOCATION_COLUMNS),
        radius_km,
    )
    return _join_to_readings(
        hotel_index.within(readings.select(*SITE_COLUMNS).distinct()), readings, "inner"
    )


def nearest_weather_sites(
    spark: SparkSession, data_dir: str, count: int = 3, radius_km: float = 150.0
) -> DataFrame:
    """Return each hotel's nearest weather sites, for use as its primary and backup sources."""
    sites = aggregate_sites(located_readings(spark, data_dir)).selectExpr(
        "lat AS latitude", "lng AS longitude", "readings"
    )
    hotels = located_hotels(spark, data_dir).selectExpr(
        "hotel_id", "latitude AS lat", "longitude AS lng"
    )
    nearest = PlaceIndex(sites, radius_km).nearest(
        hotels.select(*SITE_COLUMNS).distinct(), count
    )
    return (
        Lookup.stored(nearest)
        .attach(hotels, SITE_COLUMNS)
        .selectExpr(
            "hotel_id",
            "place",
            "latitude AS lat",
            "longitude AS lng",
            "distance_km",
            "readings",
        )
    )


def missed_nearest_hotels(
    spark: SparkSession, data_dir: str, radius_km: float = 10.0
) -> DataFrame:
    """Find hotels that are nearest to a reading but not matched to it, due to a cell boundary or a bad geohash."""
    nearest = find_nearest_hotels(
        aggregate_sites(located_readings(spark, data_dir)),
        located_hotels(spark, data_dir),
        radius_km,
    )
    is_matched = F.array_contains(
        enclosing_cells("hotel_geohash"), F.col("cell")
    ).eqNullSafe(True)
    return (
        resolve_cells(
            nearest,
            build_occupancy_index(read_hotel_directory(spark, data_dir)),
            keep_misses=True,
        )
        .filter(~is_matched)
        .groupBy("hotel_id")
        .agg(
            F.sum("readings").alias("missed_readings"),
            F.expr("sum(IF(cell IS NULL, readings, 0)) AS dropped_readings"),
            F.min("distance_km").alias("min_km"),
        )
    )


def interpolate_hotel_temperature(
    spark: SparkSession, data_dir: str, radius_km: float = 25.0
) -> DataFrame:
    """Estimate each hotel's daily temperature from nearby sites using inverse distance weighting (power 2)."""
    readings = temperature_readings(spark, data_dir)
    hotels = located_hotels(spark, data_dir).select("hotel_id", *HOTEL_LOCATION_COLUMNS)
    location_index = PlaceIndex(
        hotels.select(*HOTEL_LOCATION_COLUMNS).distinct(),
        radius_km,
        leaf_size=_INTERPOLATION_LEAF_SIZE,
    )
    # Collect each site's daily values into an array and co-locate nearby sites in one partition. The weighted
    # terms are then aggregated map-side, so no site-hotel pair is materialized or shuffled.
    yearly_site_series = materialize(
        readings.groupBy(*SITE_COLUMNS, "weather_date")
        .agg(F.avg("avg_tmpr_c").alias("mean_c"))
        .groupBy(*SITE_COLUMNS, F.year("weather_date").alias("year"))
        .agg(F.collect_list(F.struct("weather_date", "mean_c")).alias("days"))
    )
    partitioned_series = yearly_site_series.repartitionByRange(
        shuffle_partitions(spark), geohash.encode(*SITE_COLUMNS), *SITE_COLUMNS, "year"
    )
    weight = 1 / F.pow(F.greatest("distance_km", F.lit(MIN_WEIGHTING_DISTANCE_KM)), 2)
    daily_location_estimates = (
        location_index.within(partitioned_series)
        .select(*HOTEL_LOCATION_COLUMNS, weight.alias("weight"), F.inline("days"))
        .groupBy(*HOTEL_LOCATION_COLUMNS, "weather_date")
        .agg(
            F.count("*").alias("sites"),
            F.expr("sum(weight * mean_c) / sum(weight) AS temperature_c"),
        )
    )
    daily_hotel_estimates = Lookup(hotels).attach(
        daily_location_estimates, HOTEL_LOCATION_COLUMNS, costly=True
    )
    return daily_hotel_estimates.select(
        "hotel_id", "weather_date", "sites", "temperature_c"
    )
