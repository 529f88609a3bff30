"""Coverage, distance and fan-out metrics for geohash matching between readings and hotels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staycast.functions import sphere
from staycast.operators.homes import get_home_cells, fan_out_to_hotels, with_home
from staycast.operators.joins import Lookup
from staycast.operators.matching import (
    PRECISION_LEVELS,
    count_by_cell,
    expand_prefixes,
    get_matched_readings,
    build_occupancy_index,
)
from staycast.operators.ordered import (
    iterative_histogram_quantiles,
    with_cumulative_weights,
)
from staycast.sources.archive import (
    read_hotel_directory,
    located_hotels,
    located_readings,
    aggregate_sites,
)
from staycast.sources.inputs import ensure_min_parallelism
from staycast.sources.scratch import materialize


def unmatched_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the precision-3 cells that contain no hotels and whose readings are therefore dropped."""
    readings = located_readings(spark, data_dir)
    occupied_regions = build_occupancy_index(
        read_hotel_directory(spark, data_dir)
    ).select(F.col("region").alias("cell"))
    return (
        readings.withColumn("cell", F.substring("geohash", 1, 3))
        .join(F.broadcast(occupied_regions), "cell", "left_anti")
        .groupBy("cell")
        .agg(
            F.count("*").alias("readings"),
            F.count_distinct("lat", "lng").alias("sites"),
            F.min("weather_date").alias("first_date"),
            F.max("weather_date").alias("last_date"),
        )
        .withColumn("share", F.col("readings") / readings.select(F.count("*")).scalar())
    )


def hotel_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each hotel's matched readings per precision, and those it misses due to higher-precision matches."""
    hotels = read_hotel_directory(spark, data_dir)
    matched_readings = get_matched_readings(located_readings(spark, data_dir), hotels)
    daily_cell_counts = materialize(
        matched_readings.groupBy("cell", "weather_date").count()
    )
    count_columns = [f"readings_{level}" for level in PRECISION_LEVELS]
    home_counts = (
        daily_cell_counts.join(get_home_cells(hotels), "cell")
        .groupBy("home")
        .agg(
            *(
                F.expr(f"sum(IF(length(cell) = {level}, count, 0)) AS {name}")
                for level, name in zip(PRECISION_LEVELS, count_columns)
            ),
            F.count_distinct("weather_date").alias("days"),
        )
    )
    region_counts = daily_cell_counts.groupBy(
        F.substring("cell", 1, 3).alias("region")
    ).agg(F.sum("count").alias("nearby"))
    home_coverage = (
        with_home(hotels)
        .selectExpr("home", "left(home, 3) AS region")
        .distinct()
        .join(region_counts, "region", "left")
        .join(home_counts, "home", "left")
        .fillna(0)
        .selectExpr(
            "home",
            *count_columns,
            f"nearby - ({' + '.join(count_columns)}) AS hidden_readings",
            "days",
        )
    )
    return fan_out_to_hotels(home_coverage, hotels)


def cell_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank cells by the number of forecasts they produce (matched readings times hotel count)."""
    hotels = read_hotel_directory(spark, data_dir)
    cells = materialize(
        get_matched_readings(located_readings(spark, data_dir), hotels)
        .groupBy("cell", "precision")
        .agg(F.count("*").alias("readings"))
        .join(count_by_cell(expand_prefixes(hotels)), "cell")
        .withColumn("forecasts", F.col("readings") * F.col("hotel_count"))
    )
    ranks = with_cumulative_weights(
        cells.groupBy("forecasts").count(), [], "forecasts", "count"
    ).selectExpr("forecasts", "total - running + 1 AS volume_rank")
    share = F.col("forecasts") / cells.select(F.sum("forecasts")).scalar()
    return (
        Lookup.stored(ranks)
        .attach(cells, ["forecasts"])
        .select(*cells.columns, share.alias("share"), "volume_rank")
    )


def match_distance_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and exact quantiles of the distance from readings to matched hotels, per precision.

    Distances are computed per pair of distinct locations, weighted by match count, and never materialized.
    """
    sites = materialize(
        get_matched_readings(
            aggregate_sites(located_readings(spark, data_dir)),
            read_hotel_directory(spark, data_dir),
        )
    )
    hotel_locations = (
        expand_prefixes(located_hotels(spark, data_dir))
        .groupBy("cell", "latitude", "longitude")
        .count()
    )
    distance = sphere.distance_km("lat", "lng", "latitude", "longitude")
    profile = iterative_histogram_quantiles(
        Lookup.stored(hotel_locations)
        .attach(ensure_min_parallelism(sites), ["cell"])
        .withColumn("km", distance),
        "precision",
        "km",
        F.col("readings") * F.col("count"),
        {"median_km": 50, "p95_km": 95, "max_km": 100},
    )
    return profile.selectExpr(
        "precision",
        "total AS pairs",
        "mean AS mean_km",
        "median_km",
        "p95_km",
        "max_km",
    )
