"""Schema inference for the feeds and schema evolution for the typed forecast table."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

from staycast.functions import documents
from staycast.operators.decoding import DECLARED_HOTEL_FIELDS
from staycast.plans.feeds import hotel_feed, is_declared, payload_shapes, weather_feed
from staycast.plans.forecasts import store_typed_forecasts
from staycast.plans.hotel_feed import HOTEL_FIELDS
from staycast.sources.inputs import WEATHER_FIELDS
from staycast.sources.scratch import materialize, output_folder

# The table's existing columns, by source. Undeclared fields with the same names are overwritten.
BASE_COLUMNS = {"weather": [*WEATHER_FIELDS, "geohash"], "hotel": HOTEL_FIELDS}

# Producers may use data values as field names, so cap the number of new columns per source and the size
# of their types. All remaining values are stored as JSON strings in the OTHER_FIELDS map.
MAX_NEW_COLUMNS = 200
_MAX_TYPE_CHARS = 2_000
OTHER_FIELDS = "other_fields"

# Map variant types to column types. Mixed or not yet known types fall back to STRING.
_TYPE_REWRITES = {r"\b(VOID|VARIANT|OBJECT<>)(?![\w:])": "STRING", "OBJECT<": "STRUCT<"}

# Detect precision loss: a double holds 15 digits, and a decimal widened to maximum precision has lost some.
_LONG_NUMBER_PATTERN = r"[0-9](?:\.?[0-9]){15}"
_LOSSY_TYPE_PATTERN = r"\bDOUBLE\b|DECIMAL\(38,[1-9]"


def _rewrite_type(variant_type: Column, pattern: str, replacement: str) -> Column:
    """Replace a pattern in a type string, skipping backtick-quoted field names."""
    return F.regexp_replace(
        variant_type,
        rf"\G((?:`[^`]*+`|(?!{pattern})[^`])*+){pattern}",
        f"$1{replacement}",
    )


def _column_type(variant_type: Column, has_long_numbers: Column) -> Column:
    lossless_type = F.when(
        variant_type.rlike(_LOSSY_TYPE_PATTERN), "VARIANT"
    ).otherwise(variant_type)
    sql_type = F.when(has_long_numbers, lossless_type).otherwise(
        _rewrite_type(variant_type, r"DECIMAL\(\d+,\d+\)", "DOUBLE")
    )
    for pattern, replacement in _TYPE_REWRITES.items():
        sql_type = _rewrite_type(sql_type, pattern, replacement)
    return sql_type


def infer_fields(shapes: DataFrame) -> DataFrame:
    """Infer the nested SQL type of each top-level field, returning one row per source and field.

    ``inferred_type`` is merged from all values of the field's most frequent non-null JSON type, and
    ``conflicting_records`` counts values of other types. Values with no exact SQL representation count
    as a separate type, stored as a string. ``is_new`` flags fields missing from the typed forecast table.
    """
    in_table = {
        source: F.col("field").isin(names) for source, names in BASE_COLUMNS.items()
    }
    is_base_column = F.when(
        F.col("source") == "weather", in_table["weather"]
    ).otherwise(in_table["hotel"])
    has_long_numbers = F.bool_or(F.col("json_text").rlike(_LONG_NUMBER_PATTERN))
    return (
        documents.explode_fields(shapes)
        .filter(F.isnotnull("field"))
        .groupBy("source", "field", "json_type", F.isnull("content"))
        .agg(
            F.sum("records").alias("records"),
            F.min("first_sent_at").alias("first_sent_at"),
            _column_type(F.schema_of_variant_agg("content"), has_long_numbers).alias(
                "merged_type"
            ),
        )
        .withColumn("typed_records", F.expr("IF(json_type = 'null', 0, records)"))
        .groupBy("source", "field")
        .agg(
            F.expr(
                "max_by(merged_type, struct(typed_records, json_type, merged_type)) AS inferred_type"
            ),
            F.sum("records").alias("records"),
            F.expr("sum(typed_records) - max(typed_records) AS conflicting_records"),
            F.min("first_sent_at").alias("first_sent_at"),
        )
        .withColumn("is_new", ~is_declared("field") & ~is_base_column)
    )


def build_new_columns(
    fields: DataFrame, source: str, max_columns: int = MAX_NEW_COLUMNS
) -> list[Column]:
    """Build expressions for a source's new fields: lowercase columns for the earliest, and a map for the rest.

    Fields with conflicting types are stored as strings. When names differ only by case, the field seen
    first gets the unsuffixed name, so column names stay stable as the feed grows.
    """
    new_fields = fields.filter(
        f"is_new AND source = '{source}' AND length(field || inferred_type) <= {_MAX_TYPE_CHARS}"
    )
    rows = new_fields.orderBy("first_sent_at", "field").take(max_columns)
    used_names = {*BASE_COLUMNS[source], OTHER_FIELDS}
    columns = []
    for row in rows:
        source_type = (
            StringType()
            if row.conflicting_records
            else DataType.fromDDL(row.inferred_type)
        )
        is_simple_name = re.fullmatch(r"\w+", row.field, re.ASCII)
        value = (
            documents.field(row.field)
            if is_simple_name
            else F.try_element_at(documents.fields(), F.lit(row.field))
        )
        value = value.try_cast(source_type).cast(_lowercase_field_names(source_type))
        if source_type == StringType():
            value = F.coalesce(value, documents.oversized_field(row.field)["text"])
        columns.append(value.alias(_reserve_column_name(row.field, used_names)))
    declared_fields = DECLARED_HOTEL_FIELDS if source == "hotel" else ()
    return [
        *columns,
        _other_fields_map(
            [*BASE_COLUMNS[source], *declared_fields, *(row.field for row in rows)]
        ),
    ]


def _other_fields_map(excluded_fields: list[str]) -> Column:
    regular = F.transform_values(
        documents.fields(without=excluded_fields), lambda _, content: F.to_json(content)
    )
    oversized = F.map_filter("oversized", lambda name, _: ~name.isin(excluded_fields))
    names = F.concat(F.map_keys(regular), F.coalesce(F.map_keys(oversized), F.array()))
    json_values = F.concat(
        F.map_values(regular),
        F.coalesce(F.map_values(oversized)["json_text"], F.array()),
    )
    return F.map_from_arrays(names, json_values).alias(OTHER_FIELDS)


def _lowercase_field_names(data_type: DataType) -> DataType:
    if isinstance(data_type, ArrayType):
        return ArrayType(_lowercase_field_names(data_type.elementType))
    if isinstance(data_type, StructType):
        used_names: set[str] = set()
        return StructType(
            [
                StructField(
                    _reserve_column_name(f.name, used_names),
                    _lowercase_field_names(f.dataType),
                )
                for f in data_type
            ]
        )
    return data_type


def _reserve_column_name(field: str, used_names: set[str]) -> str:
    """Return a unique, warehouse-safe column name for the field and add it to ``used_names``."""
    name = re.sub(r"[^a-z0-9]", "_", field.lower()) or "_"
    while name in used_names:
        name += "_"
    used_names.add(name)
    return name


def infer_payload_schema(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_columns: int = MAX_NEW_COLUMNS,
) -> DataFrame:
    """Infer both feeds' nested schemas, and reload the typed forecast table with their new fields.

    The table's declared fields keep their names, types and order. Returns all inferred fields.
    """
    weather = weather_feed(spark, data_dir)
    hotels = hotel_feed(spark, data_dir)
    fields = materialize(infer_fields(payload_shapes(weather, hotels)))
    new_columns = (
        build_new_columns(fields, source, max_columns)
        for source in ("weather", "hotel")
    )
    store_typed_forecasts(weather, hotels, output_folder(spark, out_dir), *new_columns)
    return fields
