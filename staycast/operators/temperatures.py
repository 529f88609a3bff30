"""Mergeable temperature summaries, so that readings are aggregated only once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staycast.operators.matching import geohash_prefixes


def summary_aggregates() -> list[Column]:
    """Return aggregates for the reading count and the temperature sum, minimum and maximum."""
    return [
        F.count("*").alias("readings"),
        F.sum("avg_tmpr_c").alias("sum_c"),
        F.min("avg_tmpr_c").alias("min_c"),
        F.max("avg_tmpr_c").alias("max_c"),
    ]


def summary_merge_aggregates() -> list[Column]:
    """Return aggregates that merge summaries of disjoint sets of readings."""
    return [
        F.sum("readings").alias("readings"),
        F.sum("sum_c").alias("sum_c"),
        F.min("min_c").alias("min_c"),
        F.max("max_c").alias("max_c"),
    ]


def with_mean(summaries: DataFrame) -> DataFrame:
    """Replace ``sum_c`` with ``mean_c``."""
    return summaries.withColumn("sum_c", F.expr("sum_c / readings")).withColumnRenamed(
        "sum_c", "mean_c"
    )


def build_summary_pyramid(readings: DataFrame) -> DataFrame:
    """Build daily summaries per cell at geohash precisions 5, 4 and 3, rolled up from the finest."""
    return with_mean(
        readings.groupBy("geohash", "weather_date")
        .agg(*summary_aggregates())
        .withColumn("cell", F.explode(geohash_prefixes("geohash")))
        .groupBy("cell", "weather_date", F.length("cell").alias("precision"))
        .agg(*summary_merge_aggregates())
    )
