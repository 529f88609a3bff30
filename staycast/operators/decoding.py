"""Decode and validate raw records. Every step supports both batch and streaming DataFrames.

Decoding never drops rows: it adds a ``reason`` column that is null for valid records and otherwise
holds the rejection reason. Use :func:`drop_invalid` and :func:`get_rejected_records` to split them.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staycast.functions import documents, geohash
from staycast.functions.evaluation import evaluate_once
from staycast.functions.numbers import finite_or_null
from staycast.functions.oversized import split_oversized
from staycast.operators.matching import is_indexable
from staycast.session import configure
from staycast.sources.inputs import WEATHER_FIELDS

# These hotel field names are lowercased because warehouse tables have no uppercase columns.
CAPITALIZED_HOTEL_FIELDS = (
    "Id",
    "Name",
    "Longitude",
    "Latitude",
    "Address",
    "City",
    "Country",
)
DECLARED_HOTEL_FIELDS = (*CAPITALIZED_HOTEL_FIELDS, "geohash")
_LOWERCASE_HOTEL_FIELDS = [name.lower() for name in CAPITALIZED_HOTEL_FIELDS]

# A plain reading has the usual producer format: declared fields in order, simple values, no whitespace.
_PLAIN_VALUE_PATTERNS = {
    "double": r"-?(?!0[0-9])[0-9]{1,9}+\.[0-9]{1,20}+",
    "string": r'"[0-9-]{10}"',
    "int": r"[1-9][0-9]{0,8}+",
}
_PLAIN_READING_PATTERN = r"\A\{%s\}\z" % ",".join(
    f'"{name}":{_PLAIN_VALUE_PATTERNS[sql_type]}'
    for name, sql_type in WEATHER_FIELDS.items()
)


def is_plain_reading() -> Column:
    """Check whether ``value`` is a reading with exactly the declared fields in the usual format. Never null."""
    return F.col("value").rlike(_PLAIN_READING_PATTERN).eqNullSafe(True)


def parse_records(records: DataFrame, skip: Column | None = None) -> DataFrame:
    """Parse ``value`` as a strict JSON object, adding ``document``, ``oversized`` and ``reason``.

    Records for which ``skip`` is true are known to be objects and are not parsed.
    """
    configure(records.sparkSession)
    skip = F.lit(False) if skip is None else skip
    split = records.withColumn("_split", split_oversized(F.when(~skip, F.col("value"))))
    # Spark's parser ignores anything after the first JSON value. To detect trailing content, wrap
    # the text in an array that must end with the text's own hash.
    value = F.col("value")
    checksum = F.xxhash64("value")
    wrapped_json = F.concat(
        F.lit("["),
        F.coalesce("_split.rest", value),
        F.lit(","),
        checksum.cast("string"),
        F.lit("]"),
    )
    reason = (
        F.when(skip, None)
        .when(value.isNull(), "null_value")
        .when(value.rlike(rf"\A{documents.WHITESPACE_PATTERN}\z"), "blank")
        .when(
            ~F.try_variant_get("_sealed", "$[1]", "bigint").eqNullSafe(checksum),
            "malformed",
        )
        .when(~value.rlike(rf"\A{documents.WHITESPACE_PATTERN}\{{"), "not_object")
    )
    validated = evaluate_once(
        evaluate_once(split, _sealed=F.when(~skip, F.try_parse_json(wrapped_json))),
        reason=reason,
    )
    document = F.when(
        F.isnull("reason"), F.try_variant_get("_sealed", "$[0]", "variant")
    )
    return evaluate_once(
        validated, document=document, oversized=F.col("_split.fields")
    ).drop("_sealed", "_split")


def drop_invalid(decoded: DataFrame) -> DataFrame:
    """Return the valid records without the ``reason`` column."""
    return decoded.filter(F.isnull("reason")).drop("reason")


def get_rejected_records(
    decoded: DataFrame, source: str, *extra_columns: str
) -> DataFrame:
    """Return the invalid records verbatim, with their source name and rejection reason."""
    return decoded.filter(F.isnotnull("reason")).select(
        F.lit(source).alias("source"),
        "record_id",
        "key",
        "value",
        "reason",
        *extra_columns,
    )


def reject_columns() -> list[Column]:
    """Return the columns :func:`get_rejected_records` needs besides the id and key, nulling out valid payloads."""
    return [
        F.col("reason"),
        F.when(F.isnotnull("reason"), F.col("value")).alias("value"),
    ]


def _reject_unless(is_valid: Column, reason: str) -> Column:
    return F.coalesce("reason", F.when(is_valid, None).otherwise(reason))


@cache
def _declared_field(name: str, sql_type: str, position: int) -> Column:
    """Extract a typed field from the raw text of a plain reading, or otherwise from the parsed document.

    The expression is cached to avoid rebuilding it for every streaming micro-batch.
    """
    delimiter, count = (",", position) if position < len(WEATHER_FIELDS) else ("}", 1)
    token = F.substring_index(F.substring_index("value", delimiter, count), ":", -1)
    is_plain = F.col("plain")
    if sql_type == "string":
        return F.when(is_plain, F.replace(token, F.lit('"'))).otherwise(
            documents.string_field(name)
        )
    if sql_type == "int":
        return (
            F.when(is_plain, token)
            .otherwise(documents.integer_field(name))
            .try_cast("int")
        )
    number = documents.extract_json_number(documents.text_field(name))
    return finite_or_null(F.when(is_plain, token).otherwise(number).try_cast("double"))


def decode_readings(records: DataFrame) -> DataFrame:
    """Add the declared weather fields as typed columns. Values of the wrong type become null.

    Most records take a fast path: one regex match flags them as ``plain``, and their fields are extracted
    as substrings, which is much cheaper than JSON parsing. Only the remaining records get a ``document``.
    """
    flagged = evaluate_once(records, plain=is_plain_reading())
    return parse_records(flagged, skip=F.col("plain")).withColumns(
        {
            name: _declared_field(name, sql_type, position)
            for position, (name, sql_type) in enumerate(WEATHER_FIELDS.items(), start=1)
        }
    )


def decode_weather(records: DataFrame) -> DataFrame:
    """Decode and geohash weather records, rejecting those without valid coordinates.

    Adds the typed fields, ``geohash``, and ``weather``: the full document as compact JSON, including
    unknown fields, with the computed geohash replacing any existing one.
    """
    decoded = evaluate_once(decode_readings(records), "lat", "lng")
    geohashed = evaluate_once(decoded, geohash=geohash.encode("lat", "lng"))
    old_geohash_member = F.coalesce(
        documents.oversized_field("geohash")["member"], F.lit("")
    )
    members = F.expr("""concat('"geohash":"', geohash, '"')"""), F.array_remove(
        documents.oversized_members(), old_geohash_member
    )
    weather = (
        F.when(
            F.col("plain"),
            F.expr("""concat('{"geohash":"', geohash, '",', substr(value, 2))"""),
        )
        .when(F.isnull("geohash"), None)
        .when(
            F.isnull(documents.field("geohash")),
            documents.to_json_object("document", *members),
        )
        .otherwise(
            documents.to_json_object(documents.fields(without=["geohash"]), *members)
        )
    )
    return geohashed.withColumns(
        {
            "weather": weather,
            "reason": _reject_unless(F.isnotnull("geohash"), "bad_coordinates"),
        }
    )


def lowercase_fields(parsed: DataFrame) -> DataFrame:
    """Add ``hotel`` (the object as canonical JSON with declared field names lowercased) and ``declared``.

    Each renamed field overwrites any existing field with the lowercase name, with null if the source is absent.
    ``declared`` is a struct of those fields and the geohash as strings. The id is read from the canonical
    form so that 100, 100.0 and 1e2 all normalize to "100" in every job.
    """
    return (
        parsed.withColumn("_hotel", _renamed_document())
        .withColumns(_hotel_text_columns())
        .drop("_hotel")
    )


@cache
def _renamed_document() -> Column:
    renamed_fields = F.map_from_arrays(
        F.lit(_LOWERCASE_HOTEL_FIELDS),
        F.array(*map(documents.field, CAPITALIZED_HOTEL_FIELDS)),
    )
    non_oversized_fields = F.map_filter(
        renamed_fields,
        lambda name, _: documents.oversized_field(F.initcap(name)).isNull(),
    )
    other_fields = documents.fields(
        without=[*CAPITALIZED_HOTEL_FIELDS, *_LOWERCASE_HOTEL_FIELDS]
    )
    return documents.canonicalize(F.map_concat(non_oversized_fields, other_fields))


@cache
def _hotel_text_columns() -> dict[str, Column]:
    def rename_member(name: Column, field: Column) -> Column:
        lowercased = F.concat(F.lit('"'), F.lower(name), F.lit('":'), field.json_text)
        return F.when(name.isin(*CAPITALIZED_HOTEL_FIELDS), lowercased).when(
            ~name.isin(_LOWERCASE_HOTEL_FIELDS), field.member
        )

    text_columns = {
        name.lower(): documents.literal_text_field(name)
        for name in DECLARED_HOTEL_FIELDS
    }
    text_columns["id"] = F.coalesce(
        F.try_variant_get("_hotel", "$.id", "string"),
        documents.oversized_field("Id")["text"],
    )
    return {
        "hotel": documents.to_json_object(
            "_hotel", F.map_values(F.transform_values("oversized", rename_member))
        ),
        "declared": F.struct(
            *(column.alias(name) for name, column in text_columns.items())
        ),
    }


def decode_hotels(records: DataFrame) -> DataFrame:
    """Decode hotel records, rejecting those whose geohash cannot be indexed.

    Adds the columns from :func:`lowercase_fields`, plus the string columns ``hotel_id`` and ``hotel_geohash``.
    """
    parsed = lowercase_fields(parse_records(records)).withColumns(
        {
            "hotel_id": F.col("declared.id"),
            "hotel_geohash": documents.string_field("geohash"),
        }
    )
    return parsed.withColumn(
        "reason", _reject_unless(is_indexable("hotel_geohash"), "bad_geohash")
    )


def deduplicate_hotels(decoded: DataFrame) -> DataFrame:
    """Deduplicate valid hotel documents, adding their count (``copies``) and first-seen time (``known_at``).

    Documents that share an id but differ in any field are treated as different hotels.
    """
    return (
        drop_invalid(decoded)
        .groupBy("hotel", "hotel_id", "hotel_geohash")
        .agg(F.count("*").alias("copies"), F.min("sent_at").alias("known_at"))
    )
