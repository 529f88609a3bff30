"""Jobs that decode the raw feeds, quarantine invalid records and detect schema drift."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staycast.functions import documents
from staycast.operators.decoding import (
    DECLARED_HOTEL_FIELDS,
    decode_hotels,
    decode_readings,
    decode_weather,
    drop_invalid,
    is_plain_reading,
    parse_records,
    get_rejected_records,
)
from staycast.sources.inputs import WEATHER_FIELDS, read_table, ensure_min_parallelism
from staycast.sources.scratch import materialize, output_folder
from staycast.sources.table import Table


def weather_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all records currently in the weather feed."""
    return ensure_min_parallelism(read_table(spark, data_dir, "weather_records"))


def hotel_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all records currently in the hotel feed, without checkpointing progress."""
    return ensure_min_parallelism(read_table(spark, data_dir, "hotel_records"))


def _union_json_objects(
    weather_records: DataFrame, hotel_records: DataFrame
) -> DataFrame:
    """Union the JSON objects from both feeds, tagged by ``source``, without validating their fields."""
    weather = weather_records.withColumn("source", F.lit("weather"))
    return drop_invalid(
        parse_records(
            weather.unionByName(hotel_records.withColumn("source", F.lit("hotel")))
        )
    )


def payload_shapes(weather_records: DataFrame, hotel_records: DataFrame) -> DataFrame:
    """Return both feeds' JSON objects, each with the number of ``records`` it represents and their ``sent_at`` range.

    Plain readings all share one schema, so they are collapsed into a single representative row.
    """
    per_record_exprs = [
        "value",
        "1L AS records",
        "sent_at AS first_sent_at",
        "sent_at AS last_sent_at",
    ]
    plain_readings = weather_records.filter(is_plain_reading())
    plain_summary = plain_readings.selectExpr(
        "min(value)", "count(*)", "min(sent_at)", "max(sent_at)"
    )
    other_readings = weather_records.filter(~is_plain_reading()).selectExpr(
        *per_record_exprs
    )
    return _union_json_objects(
        other_readings.union(plain_summary), hotel_records.selectExpr(*per_record_exprs)
    )


def is_declared(field_column: str) -> Column:
    """Check whether ``field_column`` holds a field name declared in the schema of the row's ``source``."""
    is_weather_field = F.col(field_column).isin(*WEATHER_FIELDS)
    return F.when(F.col("source") == "weather", is_weather_field).otherwise(
        F.col(field_column).isin(*DECLARED_HOTEL_FIELDS)
    )


def decode_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the weather payloads that are JSON objects into typed columns.

    Quoted numbers are parsed as numbers. A field of the wrong type becomes null without affecting other fields.
    """
    return drop_invalid(decode_readings(weather_feed(spark, data_dir))).select(
        "record_id", "key", *WEATHER_FIELDS
    )


def decode_json_open(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per record and undeclared field that typed decoding would drop, including nested values."""
    json_objects = _union_json_objects(
        weather_feed(spark, data_dir).filter(~is_plain_reading()),
        hotel_feed(spark, data_dir),
    )
    return (
        documents.explode_fields(json_objects)
        .filter(~is_declared("field"))
        .selectExpr(
            *("source", "record_id", "field", "json_type"),
            "IF(json_type IN ('string', 'boolean'), text, NULL) AS text_value",
            "IF(json_type = 'number', DOUBLE(text), NULL) AS number_value",
            *("members", "json_text"),
        )
    )


def usable_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw records from both feeds that pass validation for enrichment."""
    weather = decode_weather(weather_feed(spark, data_dir)).withColumn(
        "source", F.lit("weather")
    )
    hotels = decode_hotels(hotel_feed(spark, data_dir)).withColumn(
        "source", F.lit("hotel")
    )
    columns = ["source", "record_id", "key", "value"]
    return (
        drop_invalid(weather)
        .select(*columns)
        .union(drop_invalid(hotels).select(*columns))
    )


def quarantine(
    decoded_weather: DataFrame, decoded_hotels: DataFrame, out_dir: str
) -> Table:
    """Write the invalid records from both feeds to the ``rejected_records`` table."""
    table = Table(decoded_weather.sparkSession, f"{out_dir}/rejected_records")
    table.replace(
        get_rejected_records(decoded_weather, "weather")
        .union(get_rejected_records(decoded_hotels, "hotel"))
        .hint("rebalance")
    )
    return table


def rejected_records(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine every record that fails validation for enrichment, with its raw payload and rejection reason.

    The reasons are null_value, blank, malformed, not_object, bad_coordinates and bad_geohash.
    """
    weather = decode_weather(weather_feed(spark, data_dir))
    hotels = decode_hotels(hotel_feed(spark, data_dir))
    return quarantine(weather, hotels, output_folder(spark, out_dir)).read()


def coerce_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each weather payload's coordinates as numbers, with a status giving the input format or failure reason.

    The statuses are number, quoted, missing, not_numeric and out_of_range. Invalid values become null, never zero.
    """
    readings = drop_invalid(decode_readings(weather_feed(spark, data_dir)))
    value_columns, status_columns = [], []
    for name, limit in (("lat", 90), ("lng", 180)):
        in_range = F.abs(name) <= limit
        raw_text = documents.text_field(name)
        status = (
            F.when(in_range & F.isnotnull(documents.string_field(name)), "quoted")
            .when(in_range, "number")
            .when(
                F.isnotnull(name) | (documents.extract_json_number(raw_text) != ""),
                "out_of_range",
            )
            .when(F.isnotnull(raw_text), "not_numeric")
            .otherwise("missing")
        )
        value_columns.append(F.when(in_range, F.col(name)).alias(name))
        status_columns.append(status.alias(f"{name}_status"))
    return readings.select("record_id", *value_columns, *status_columns)


def payload_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the feeds for schema drift: frequency and first and last occurrence per field and JSON type."""
    payloads = payload_shapes(
        weather_feed(spark, data_dir), hotel_feed(spark, data_dir)
    )
    # Count each object only on its first field's row, so the totals don't require parsing the JSON again.
    profile = materialize(
        documents.explode_fields(payloads)
        .groupBy("source", "field", "json_type")
        .agg(
            F.expr("sum(IF(position > 0, 0, records)) AS objects"),
            F.sum("records").alias("records"),
            F.min("first_sent_at").alias("first_sent_at"),
            F.max("last_sent_at").alias("last_sent_at"),
        )
    )
    source_totals = F.broadcast(
        profile.groupBy("source").agg(F.sum("objects").alias("total"))
    )
    return (
        profile.filter(F.isnotnull("field"))
        .join(source_totals, "source")
        .withColumn("share", F.expr("records / total"))
        .select(
            "source",
            "field",
            "json_type",
            "records",
            "share",
            "first_sent_at",
            "last_sent_at",
        )
    )
