"""Cluster cells into climate zones by the mean and standard deviation of their temperatures."""

from __future__ import annotations

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staycast.functions.numbers import is_finite
from staycast.sources.archive import daily_cell_means, temperature_readings
from staycast.sources.scratch import materialize, output_folder
from staycast.sources.table import Table

# K-means has converged when no center moves further than this, in degrees.
_TOLERANCE_C = 0.01


def compute_cell_climates(readings: DataFrame, min_days: int) -> DataFrame:
    """Return the mean and standard deviation of daily temperatures for each cell with at least ``min_days`` days."""
    return (
        daily_cell_means(readings)
        .groupBy("cell")
        .agg(
            F.avg("temperature_c").alias("mean_c"),
            F.stddev_pop("temperature_c").alias("sd_c"),
            F.count("*").alias("days"),
        )
        .filter(F.col("days") >= min_days)
        .drop("days")
    )


def _nearest_center(centers: list[list[float]]) -> dict[str, Column]:
    """Return columns for the nearest center's 1-based index (``zone``) and the distance to it (``gap``)."""
    distances = F.array(
        *(F.hypot(F.col("mean_c") - mean, F.col("sd_c") - sd) for mean, sd in centers)
    ).cast("array<double>")
    return {
        "zone": F.array_position(distances, F.array_min(distances)).cast("int"),
        "gap": F.array_min(distances),
    }


def run_kmeans(
    points: DataFrame, centers: list[list[float]], k: int
) -> list[list[float]]:
    """Run k-means from ``centers`` until convergence and return the sorted centers, with no empty clusters.

    A missing or empty cluster is reinitialized at the point farthest from its nearest center, so fewer
    than ``k`` centers are returned only if there are fewer than ``k`` distinct points.
    """
    while True:
        clusters = (
            points.withColumns(_nearest_center(centers))
            .groupBy("zone")
            .agg(
                F.expr("array(avg(mean_c), avg(sd_c)) AS middle"),
                F.expr("max(array(gap, mean_c, sd_c)) AS farthest"),
            )
            .collect()
        )
        new_centers = sorted(cluster.middle for cluster in clusters)
        max_distance, *farthest_point = max(cluster.farthest for cluster in clusters)
        if (
            len(new_centers) < k
            and max_distance > 0
            and points.distinct().limit(k).count() > len(new_centers)
        ):
            new_centers = sorted([*new_centers, farthest_point])
        elif len(new_centers) == len(centers) and np.allclose(
            new_centers, centers, atol=_TOLERANCE_C
        ):
            return centers
        centers = new_centers


def fit_zones(climates: DataFrame, k: int) -> DataFrame:
    """Fit ``k`` zone centers with k-means, at most one per distinct point, numbered from coldest to warmest."""
    points = climates.filter(is_finite("mean_c") & is_finite("sd_c")).select(
        "mean_c", "sd_c"
    )
    centers = []
    if not points.isEmpty():
        features = points.select(
            array_to_vector(F.array("mean_c", "sd_c")).alias("features")
        )
        initial_centers = (
            KMeans(k=k, seed=1, initSteps=5, tol=_TOLERANCE_C)
            .fit(features)
            .clusterCenters()
        )
        centers = run_kmeans(
            points, sorted(center.tolist() for center in initial_centers), k
        )
    centers_df = climates.sparkSession.tvf.posexplode(
        F.lit(centers).cast("array<array<double>>")
    )
    return centers_df.selectExpr(
        "pos + 1 AS zone", "col[0] AS mean_c", "col[1] AS sd_c"
    )


def assign_zones(climates: DataFrame, zones: DataFrame) -> DataFrame:
    """Assign each cell to the ``zone`` with the nearest center, including cells not seen in training."""
    centers = [[zone.mean_c, zone.sd_c] for zone in zones.orderBy("zone").collect()]
    return climates.withColumn("zone", _nearest_center(centers)["zone"])


def climate_zones(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    count: int = 5,
    min_days: int = 14,
) -> DataFrame:
    """Fit climate zones for comparing destinations, save their centers, and assign each cell to a zone."""
    climates = materialize(
        compute_cell_climates(temperature_readings(spark, data_dir), min_days)
    )
    zones_table = Table(spark, f"{output_folder(spark, out_dir)}/climate_zones")
    zones_table.replace(fit_zones(climates, count))
    return assign_zones(climates, zones_table.read())
