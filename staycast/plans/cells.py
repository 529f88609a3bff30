"""Temperature and hotel aggregates per geohash cell, for maps and fast lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staycast.functions import geohash
from staycast.operators import temperatures
from staycast.operators.joins import Lookup
from staycast.operators.matching import (
    PRECISION_LEVELS,
    count_by_cell,
    expand_prefixes,
    geohash_prefixes,
)
from staycast.sources.archive import (
    daily_cell_means,
    read_hotel_directory,
    located_hotels,
    temperature_readings,
)
from staycast.sources.files import SharedPath
from staycast.sources.scratch import output_folder


def cell_temperature_pyramid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily temperature summaries for every geohash cell at precisions 5, 4 and 3."""
    return temperatures.build_summary_pyramid(temperature_readings(spark, data_dir))


def fill_missing_days(
    spark: SparkSession, data_dir: str, max_gap_days: int = 3
) -> DataFrame:
    """Return daily temperatures per cell, with short gaps linearly interpolated and flagged as ``filled``."""
    cell_date_window = Window.partitionBy("cell").orderBy("weather_date")
    return (
        daily_cell_means(temperature_readings(spark, data_dir))
        .withColumns(
            {
                "days_to_next": F.datediff(
                    F.lead("weather_date").over(cell_date_window), "weather_date"
                ),
                "rise_c": F.lead("temperature_c").over(cell_date_window)
                - F.col("temperature_c"),
            }
        )
        .selectExpr(
            "*",
            f"explode(sequence(0, IF(days_to_next - 1 <= {max_gap_days}, days_to_next - 1, 0))) AS step",
        )
        .selectExpr(
            "cell",
            "date_add(weather_date, step) AS weather_date",
            "IF(step = 0, temperature_c, temperature_c + rise_c * step / days_to_next) AS temperature_c",
            "step > 0 AS filled",
        )
    )


def to_geojson_features(cells: DataFrame) -> DataFrame:
    """Convert cell bounding boxes to GeoJSON polygon features with counterclockwise rings."""
    corners = [
        ("west", "south"),
        ("east", "south"),
        ("east", "north"),
        ("west", "north"),
        ("west", "south"),
    ]
    ring = F.array(*(F.array(*corner) for corner in corners))
    feature = F.struct(
        F.lit("Feature").alias("type"),
        F.struct(
            F.lit("Polygon").alias("type"), F.array(ring).alias("coordinates")
        ).alias("geometry"),
        F.struct("cell", "hotel_count").alias("properties"),
    )
    return cells.select(F.to_json(feature).alias("value"))


def hotel_cell_map(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the bounding box and hotel count of each cell that contains hotels.

    Also exports the cells to the ``hotel_cell_map`` directory as newline-delimited GeoJSON. Any previous
    export is kept under a different name once the new one is complete.
    """
    entries = expand_prefixes(read_hotel_directory(spark, data_dir)).filter(
        geohash.is_valid_geohash("cell", min(PRECISION_LEVELS), max(PRECISION_LEVELS))
    )
    cells = count_by_cell(entries).withColumns(
        geohash.bounds("cell", max(PRECISION_LEVELS))
    )
    SharedPath(spark, f"{output_folder(spark, out_dir)}/hotel_cell_map").supersede(
        to_geojson_features(cells).write.text
    )
    return cells


def adaptive_hotel_cells(
    spark: SparkSession,
    data_dir: str,
    max_hotels: int = 10,
    min_precision: int = 3,
    max_precision: int = 8,
) -> DataFrame:
    """Assign each hotel to a cell, subdividing cells with more than ``max_hotels`` to limit index fan-out.

    All precisions are counted in one pass. A cell is a leaf if its parent was split and it needs no further split.
    """
    entries = (
        located_hotels(spark, data_dir)
        .withColumn("geohash", geohash.encode("latitude", "longitude", max_precision))
        .select(
            "hotel_id",
            F.explode(
                geohash_prefixes("geohash", range(min_precision, max_precision + 1))
            ).alias("cell"),
        )
    )
    parent_window = Window.partitionBy(F.expr("left(cell, length(cell) - 1)"))
    leaf_cells = (
        count_by_cell(entries)
        .withColumn("in_parent", F.sum("hotel_count").over(parent_window))
        .filter(f"hotel_count <= {max_hotels} OR length(cell) = {max_precision}")
        .filter(f"in_parent > {max_hotels} OR length(cell) = {min_precision}")
        .drop("in_parent")
    )
    return (
        Lookup.stored(leaf_cells)
        .attach(entries, ["cell"])
        .select("hotel_id", "cell", "hotel_count")
    )
