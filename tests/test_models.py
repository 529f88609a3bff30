"""Tests that models are accurate on held-out data and that this data does not leak into training."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from staycast.models.countries import impute_hotel_country
from staycast.models.temperature import learn_temperature_surface, next_day_temperature
from staycast.models.zones import assign_zones, climate_zones, fit_zones, run_kmeans
from staycast.sources.table import Table
from tests import awkward, brute_force
from tests.support import assert_same_rows, query, write_tables

DAILY_CELL_MEANS_SQL = "(SELECT geohash AS cell, weather_date, avg(avg_tmpr_c) AS mean_c FROM temperatures GROUP BY ALL)"


def error_ratio(predictions_df, baseline_col):
    return predictions_df.selectExpr(
        f"avg(abs(predicted_c - actual_c)) / avg(abs({baseline_col} - actual_c))"
    ).first()[0]


def write_perturbed_tables(data_dir, should_perturb):
    """Write the edge-case readings, adding 30 degrees Celsius to selected rows unless the value is null or zero."""
    readings = [
        (
            row | {"avg_tmpr_c": row["avg_tmpr_c"] + 30}
            if row["avg_tmpr_c"] and should_perturb(row)
            else row
        )
        for row in awkward.tables()["weather_readings"]
    ]
    return write_tables(data_dir, weather_readings=readings)


def test_zones_are_compact_ordered_and_persisted(spark, sample_dir, tmp_path):
    result_df = climate_zones(spark, sample_dir, tmp_path)
    climates_sql = f"SELECT cell, avg(mean_c) AS mean_c, stddev_pop(mean_c) AS sd_c FROM {DAILY_CELL_MEANS_SQL} GROUP BY cell"
    assert_same_rows(
        result_df.drop("zone"),
        query(sample_dir, f"{climates_sql} HAVING count(*) >= 14"),
    )

    pdf = result_df.toPandas()
    points = pdf[["mean_c", "sd_c"]].to_numpy()
    centroids = pdf.groupby("zone")[["mean_c", "sd_c"]].mean()
    assert (
        list(centroids.index) == [1, 2, 3, 4, 5]
        and centroids.mean_c.is_monotonic_increasing
    )
    squared_distances = ((points[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert np.mean(squared_distances.argmin(axis=1) + 1 == pdf.zone) >= 0.95
    assert (
        squared_distances[pdf.index, pdf.zone - 1].sum()
        <= 0.15 * ((points - points.mean(axis=0)) ** 2).sum()
    )

    new_cells_df = spark.createDataFrame(
        [(-80.0, 1.0), (80.0, 1.0)], "mean_c DOUBLE, sd_c DOUBLE"
    )
    assigned_df = assign_zones(
        new_cells_df, Table(spark, tmp_path / "climate_zones").read()
    )
    assert [row.zone for row in assigned_df.collect()] == [1, 5]


@pytest.mark.parametrize("distinct_points", [1, 3, 5])
def test_one_zone_per_point_with_at_most_k_distinct_points(spark, distinct_points):
    climates_df = spark.range(500).selectExpr(
        f"DOUBLE(least(id, {distinct_points - 1})) AS mean_c", "1D AS sd_c"
    )
    assigned_df = assign_zones(climates_df, fit_zones(climates_df, 5)).distinct()
    assert sorted((row.mean_c, row.zone) for row in assigned_df.collect()) == [
        (n, n + 1) for n in range(distinct_points)
    ]


def test_kmeans_reseeds_empty_clusters(spark):
    points_df = spark.range(500).selectExpr(
        "DOUBLE(least(id, 5)) AS mean_c", "0.1D AS sd_c"
    )
    centroids = run_kmeans(points_df, [[5.0, 0.0], [100.0, 0.0], [200.0, 0.0]], 5)
    assigned_zones = {
        min(range(5), key=lambda zone: abs(centroids[zone][0] - value))
        for value in range(6)
    }
    assert assigned_zones == set(range(5))


def test_next_day_model_beats_persistence_baseline(spark, sample_dir):
    predictions_df = next_day_temperature(spark, sample_dir)
    expected_sql = f"""
        SELECT today.cell, today.weather_date, today.mean_c AS actual_c, yesterday.mean_c AS previous_c
        FROM {DAILY_CELL_MEANS_SQL} AS today JOIN {DAILY_CELL_MEANS_SQL} AS yesterday
          ON today.cell = yesterday.cell AND today.weather_date = yesterday.weather_date + 1
        WHERE today.weather_date >= DATE '2023-07-01'"""
    assert_same_rows(
        predictions_df.drop("predicted_c"), query(sample_dir, expected_sql)
    )
    assert error_ratio(predictions_df, "previous_c") <= 0.97


def test_next_day_model_has_no_target_leakage(spark, awkward_dir, tmp_path):
    perturbed_dir = write_perturbed_tables(
        tmp_path, lambda row: (row["wthr_date"] or "") >= "2023-07-01"
    )
    original_df, perturbed_df = (
        next_day_temperature(spark, data_dir)
        .filter("weather_date = DATE '2023-07-01'")
        .drop("actual_c")
        for data_dir in (awkward_dir, perturbed_dir)
    )
    assert (
        original_df.filter("abs(predicted_c) < 100").count() == original_df.count() > 0
    )
    assert_same_rows(perturbed_df, original_df)


def test_surface_model_beats_daily_mean_baseline(spark, sample_dir):
    predictions_df = learn_temperature_surface(spark, sample_dir)
    expected_sql = f"""
        SELECT cell, weather_date, mean_c AS actual_c,
               avg(mean_c) FILTER (cell[5] > '9') OVER (PARTITION BY weather_date) AS baseline_c
        FROM {DAILY_CELL_MEANS_SQL} QUALIFY cell[5] <= '9' AND baseline_c IS NOT NULL"""
    assert_same_rows(
        predictions_df.drop("predicted_c"), query(sample_dir, expected_sql)
    )
    assert error_ratio(predictions_df, "baseline_c") <= 0.7


def test_surface_model_has_no_leakage_from_held_out_cells(spark, awkward_dir, tmp_path):
    perturbed_dir = write_perturbed_tables(
        tmp_path,
        lambda row: (brute_force.geohash(row["lat"], row["lng"]) or "z")[-1].isdigit(),
    )
    original_df, perturbed_df = (
        learn_temperature_surface(spark, data_dir).drop("actual_c")
        for data_dir in (awkward_dir, perturbed_dir)
    )
    assert (
        original_df.filter("abs(predicted_c) < 100").count() == original_df.count() > 0
    )
    assert_same_rows(perturbed_df, original_df)


def test_held_out_countries_are_predicted(spark, sample_dir):
    predictions_df = impute_hotel_country(spark, sample_dir)
    held_out_sql = "SELECT hotel_id, country AS known_country FROM located_hotels WHERE country IS NULL OR hotel_id % 5 = 0"
    assert_same_rows(
        predictions_df.drop("predicted_country"), query(sample_dir, held_out_sql)
    )
    assert predictions_df.filter(F.isnull("predicted_country")).isEmpty()
    assert (
        predictions_df.selectExpr(
            "avg(INT(known_country = predicted_country))"
        ).first()[0]
        >= 0.85
    )


@pytest.mark.parametrize("trained_country", ["FJ", None])
def test_country_imputation_uses_only_training_labels_regardless_of_distance(
    spark, tmp_path, trained_country
):
    hotels = [
        {
            "hotel_id": 1,
            "country": trained_country,
            "latitude": -10.0,
            "longitude": 180.0,
        },
        {"hotel_id": 5, "country": "GH", "latitude": 10.0, "longitude": 0.0},
    ]
    predictions_df = impute_hotel_country(spark, write_tables(tmp_path, hotels=hotels))
    assert {row.predicted_country for row in predictions_df.collect()} == {
        trained_country
    }
