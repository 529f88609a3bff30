"""Data quality audits for invalid records that matching would silently drop or propagate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staycast.functions import dates, geohash
from staycast.functions.numbers import is_finite
from staycast.functions.text import trim_and_lower_ascii
from staycast.operators.joins import Lookup
from staycast.operators.matching import (
    HotelIndex,
    enclosing_cells,
    count_by_cell,
    is_indexable,
)
from staycast.operators.ordered import exact_quantiles
from staycast.sources.archive import (
    read_hotel_directory,
    located_readings,
    temperature_readings,
)
from staycast.sources.inputs import read_table

UNIT_TOLERANCE_C = 0.15
MIN_REGION_READINGS = 3


def weather_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per archived reading and ``issue`` found in its coordinates, date or temperatures."""
    has_date = F.isnotnull("date")
    date_parts_match = F.expr(
        "year <=> year(date) AND month <=> month(date) AND day <=> day(date)"
    )
    swapped_parts_match = F.expr(
        "year <=> year(date) AND month <=> day(date) AND day <=> month(date)"
    )
    has_temperatures = (is_finite("avg_tmpr_c") & is_finite("avg_tmpr_f")).eqNullSafe(
        True
    )
    issue_conditions = {
        "bad_place": ~geohash.has_valid_coordinates("lat", "lng").eqNullSafe(True),
        "bad_date": ~has_date,
        "parts_swapped": has_date & ~date_parts_match & swapped_parts_match,
        "parts_wrong": has_date & ~date_parts_match & ~swapped_parts_match,
        "no_temperature": ~has_temperatures,
        "units_differ": has_temperatures
        & (F.expr("abs((avg_tmpr_f - 32) / 1.8D - avg_tmpr_c)") > UNIT_TOLERANCE_C),
    }
    issues = F.array(
        *(F.when(condition, issue) for issue, condition in issue_conditions.items())
    )
    return (
        read_table(spark, data_dir, "weather_readings")
        .withColumn("date", dates.parse_strict_date("wthr_date"))
        .select("reading_id", F.explode(issues).alias("issue"))
        .filter(F.isnotnull("issue"))
    )


def hotel_geohash_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each hotel's stored geohash against its coordinates, which matching does not do.

    The status is unusable, ok, spelling, length, swapped (coordinates), unverifiable or elsewhere.
    """
    stored = F.col("hotel_geohash")
    computed = F.col("computed_geohash")
    common_prefix_length_sql = " + ".join(
        f"INT(left(hotel_geohash, {n}) = left(computed_geohash, {n}))"
        for n in range(1, 6)
    )
    status = (
        F.when(~is_indexable("hotel_geohash").eqNullSafe(True), "unusable")
        .when(stored == computed, "ok")
        .when(trim_and_lower_ascii(stored) == computed, "spelling")
        .when(stored.startswith(computed) | computed.startswith(stored), "length")
        .when(stored == geohash.encode(lat="longitude", lng="latitude"), "swapped")
        .when(computed.isNull(), "unverifiable")
        .otherwise("elsewhere")
    )
    return (
        read_hotel_directory(spark, data_dir)
        .withColumn("computed_geohash", geohash.encode("latitude", "longitude"))
        .select(
            "hotel_id",
            "computed_geohash",
            F.expr(common_prefix_length_sql).alias("shared_length"),
            status.alias("status"),
        )
    )


def geohash_repair_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how matches would change if hotel geohashes were recomputed from coordinates.

    Precision 0 means unmatched. A reading's matches are unchanged if its old cell, its new cell and
    their intersection have the same hotel count, so no hotel sets need to be collected.
    """
    hotels = read_hotel_directory(spark, data_dir).select(
        F.col("hotel_geohash").alias("before"),
        F.coalesce(geohash.encode("latitude", "longitude"), "hotel_geohash").alias(
            "after"
        ),
    )
    indexes = {
        version: HotelIndex.of(hotels.selectExpr(f"{version} AS hotel_geohash"))
        for version in hotels.columns
    }
    overlaps = (
        hotels.withColumn("cell_before", F.explode(enclosing_cells("before")))
        .withColumn("cell_after", F.explode(enclosing_cells("after")))
        .groupBy("cell_before", "cell_after")
        .agg(F.count("*").alias("shared"))
    )
    transitions = located_readings(spark, data_dir).select("geohash")
    for version, index in indexes.items():
        transitions = (
            index.resolve(transitions, keep_misses=True)
            .withColumnRenamed("cell", f"cell_{version}")
            .drop("precision")
        )
    transitions = (
        transitions.groupBy("cell_before", "cell_after")
        .count()
        .join(overlaps, ["cell_before", "cell_after"], "left")
    )
    for version, index in indexes.items():
        hotel_counts = count_by_cell(index.entries.rows).toDF(
            f"cell_{version}", f"hotels_{version}"
        )
        transitions = transitions.join(
            hotel_counts, f"cell_{version}", "left"
        ).withColumn(f"precision_{version}", F.length(f"cell_{version}"))
    return (
        transitions.fillna(0)
        .groupBy("precision_before", "precision_after")
        .agg(
            F.expr("sum(count) AS readings"),
            F.expr(
                "sum(IF(hotels_before = shared AND hotels_after = shared, 0, count)) AS changed_readings"
            ),
            *(
                F.expr(f"sum(count * hotels_{version}) AS forecasts_{version}")
                for version in indexes
            ),
        )
    )


def regional_outlier_readings(
    spark: SparkSession, data_dir: str, max_deviation_c: float = 10.0
) -> DataFrame:
    """Find readings far from the exact daily median of their 3-character cell, before hotel matching."""
    keys = ["cell", "weather_date"]
    readings = temperature_readings(spark, data_dir).selectExpr(
        "reading_id", "left(geohash, 3) AS cell", "weather_date", "avg_tmpr_c"
    )
    min_max_aggregates = F.min("avg_tmpr_c").alias("min_c"), F.max("avg_tmpr_c").alias(
        "max_c"
    )
    groups_with_outliers = (
        exact_quantiles(
            readings,
            keys,
            "avg_tmpr_c",
            F.lit(1),
            {"median_c": 50},
            *min_max_aggregates,
        )
        .filter(F.col("total") >= MIN_REGION_READINGS)
        .filter(
            F.expr("greatest(max_c - median_c, median_c - min_c)") > max_deviation_c
        )
        .select(*keys, "median_c", "total")
    )
    return (
        Lookup.stored(groups_with_outliers)
        .attach(readings, keys)
        .selectExpr(
            "reading_id",
            *keys,
            "median_c",
            "avg_tmpr_c - median_c AS deviation_c",
            "total AS group_readings",
        )
        .filter(F.abs("deviation_c") > max_deviation_c)
    )
