"""Temperature models: next-day forecasting and spatial interpolation for cells without readings."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staycast.functions import geohash
from staycast.models.linear import fit_linear, predict_linear
from staycast.operators.joins import Lookup
from staycast.sources.archive import daily_cell_means, temperature_readings
from staycast.sources.scratch import materialize, output_folder
from staycast.sources.table import Table

# Model inputs are clamped to this magnitude so that a single extreme outlier cannot distort a fit.
_MAX_PLAUSIBLE_C = 100.0

# Larger deviations from the weekly mean are mostly faulty readings rather than real weather.
_MAX_TYPICAL_DEVIATION_C = 4.0

_TRAILING_DAYS = (3, 7, 21)
NEXT_DAY_FEATURES = (*(f"pull_{days}" for days in _TRAILING_DAYS), "ordinary_pull")

SURFACE_FEATURES = ("north", "polar", "polar_squared")


def _clamp(value: Column | str, limit: float) -> Column:
    return F.greatest(F.least(value, F.lit(limit)), F.lit(-limit))


def build_next_day_examples(daily_means: DataFrame) -> DataFrame:
    """Build one example per cell and observed day, with ``weather_date`` set to the next day.

    The features capture mean reversion: they are the differences between the rolling means and the
    latest value, ``previous_c``. The label ``actual_c`` is null if the next day has no value yet.
    """
    cell_window = Window.partitionBy("cell").orderBy(F.unix_date("weather_date"))
    temperature = _clamp("temperature_c", _MAX_PLAUSIBLE_C)
    features = [
        (
            F.avg(temperature).over(cell_window.rangeBetween(1 - n, 0)) - temperature
        ).alias(f"pull_{n}")
        for n in _TRAILING_DAYS
    ]
    return (
        daily_means.select(
            "*",
            F.max("temperature_c")
            .over(cell_window.rangeBetween(1, 1))
            .alias("actual_c"),
            *features,
        )
        .withColumn("ordinary_pull", _clamp("pull_7", _MAX_TYPICAL_DEVIATION_C))
        .withColumn("weather_date", F.date_add("weather_date", 1))
        .withColumnRenamed("temperature_c", "previous_c")
    )


def predict_next_day(examples: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``predicted_c`` to rows from :func:`build_next_day_examples`."""
    return examples.withColumn(
        "predicted_c", _clamp("previous_c", _MAX_PLAUSIBLE_C) + predict_linear(model)
    )


def next_day_temperature(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    train_before: date = date(2023, 7, 1),
) -> DataFrame:
    """Train the next-day model on dates before ``train_before``, save it, and predict the remaining dates per cell."""
    daily_means = daily_cell_means(temperature_readings(spark, data_dir))
    examples = materialize(
        build_next_day_examples(daily_means).filter(F.isnotnull("actual_c"))
    )
    is_training = F.col("weather_date") < train_before
    temperature_change = _clamp("actual_c", _MAX_PLAUSIBLE_C) - _clamp(
        "previous_c", _MAX_PLAUSIBLE_C
    )
    model_table = Table(spark, f"{output_folder(spark, out_dir)}/next_day_model")
    model_table.replace(
        fit_linear(examples.filter(is_training), NEXT_DAY_FEATURES, temperature_change)
    )
    predictions = predict_next_day(examples.filter(~is_training), model_table.read())
    return predictions.select(
        "cell", "weather_date", "actual_c", "previous_c", "predicted_c"
    )


def estimate_surface(train_df: DataFrame, target_df: DataFrame) -> DataFrame:
    """Add ``predicted_c`` to each cell and date in ``target_df``, based on ``temperature_c`` in ``train_df``.

    The prediction is the daily mean, ``baseline_c``, plus a fitted latitude effect, plus a correction from
    the same-day residuals of nearby training cells. Dates without training data are dropped.
    """
    baselines = Lookup.stored(
        train_df.groupBy("weather_date").agg(
            F.avg("temperature_c").alias("baseline_c"),
            F.avg(_clamp("temperature_c", _MAX_PLAUSIBLE_C)).alias("level_c"),
        )
    )
    observed = train_df.select(
        "cell",
        "weather_date",
        _clamp("temperature_c", _MAX_PLAUSIBLE_C).alias("known_c"),
    )
    df = (
        baselines.attach(
            observed.unionByName(target_df, allowMissingColumns=True), ["weather_date"]
        )
        .withColumn("north", F.sin(F.radians(geohash.bounds("cell")["south"])))
        .selectExpr("*", "abs(north) AS polar", "north * north AS polar_squared")
    )
    latitude_model = fit_linear(
        df.filter(F.isnotnull("known_c")), SURFACE_FEATURES, F.expr("known_c - level_c")
    )
    df = df.withColumn("predicted_c", F.col("level_c") + predict_linear(latitude_model))
    for prefix_length in (2, 3):
        # A window partition holds at most 32,768 cells. The + 1 shrinks corrections based on few cells toward zero.
        prefix_window = Window.partitionBy(
            "weather_date", F.substring("cell", 1, prefix_length)
        )
        correction = F.sum(F.expr("known_c - predicted_c")).over(prefix_window) / (
            F.count("known_c").over(prefix_window) + 1
        )
        df = df.withColumn(
            "predicted_c", F.col("predicted_c") + F.coalesce(correction, F.lit(0.0))
        )
    return df.filter(F.isnull("known_c")).select(
        *target_df.columns, "baseline_c", "predicted_c"
    )


def learn_temperature_surface(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model temperature by location and date, and predict it for held-out cells (geohashes ending in a digit)."""
    daily_means = materialize(daily_cell_means(temperature_readings(spark, data_dir)))
    is_held_out = F.col("cell").rlike("[0-9]$")
    holdout_df = daily_means.filter(is_held_out).withColumnRenamed(
        "temperature_c", "actual_c"
    )
    return estimate_surface(daily_means.filter(~is_held_out), holdout_df)
