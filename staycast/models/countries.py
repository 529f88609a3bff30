"""Impute missing hotel countries from coordinates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staycast.functions.sphere import MAX_DISTANCE_KM
from staycast.operators.joins import Lookup
from staycast.operators.proximity import PlaceIndex
from staycast.sources.archive import located_hotels

# Hold out one in every N hotels from training so that model accuracy can be measured from the output.
HOLD_OUT_EVERY = 5


def predict_countries(
    training_df: DataFrame, hotels_df: DataFrame, n_neighbors: int
) -> DataFrame:
    """Add ``predicted_country`` to the hotels using distance-weighted k-nearest neighbors.

    Each training location votes for its most frequent country, and closer locations have higher weights.
    """
    locations_df = (
        training_df.groupBy("latitude", "longitude", "country")
        .count()
        .groupBy("latitude", "longitude")
        .agg(F.expr("max_by(country, struct(count, country)) AS vote"))
    )
    query_points_df = hotels_df.selectExpr(
        "latitude AS lat", "longitude AS lng"
    ).distinct()
    predictions_df = (
        PlaceIndex(locations_df, MAX_DISTANCE_KM)
        .nearest(query_points_df, n_neighbors)
        .groupBy("lat", "lng", "vote")
        .agg(F.expr("sum(1 / (distance_km + 1)) AS weight"))
        .groupBy(F.col("lat").alias("latitude"), F.col("lng").alias("longitude"))
        .agg(F.expr("max_by(vote, struct(weight, vote)) AS predicted_country"))
    )
    return Lookup.stored(predictions_df).attach(
        hotels_df, ["latitude", "longitude"], "left"
    )


def impute_hotel_country(
    spark: SparkSession, data_dir: str, n_neighbors: int = 3
) -> DataFrame:
    """Predict the country for hotels where it is null and for holdout hotels where it is known."""
    hotels_df = located_hotels(spark, data_dir).select(
        "hotel_id", "country", "latitude", "longitude"
    )
    is_training = F.isnotnull("country") & (F.col("hotel_id") % HOLD_OUT_EVERY != 0)
    predictions_df = predict_countries(
        hotels_df.filter(is_training), hotels_df.filter(~is_training), n_neighbors
    )
    return predictions_df.selectExpr(
        "hotel_id", "country AS known_country", "predicted_country"
    )
