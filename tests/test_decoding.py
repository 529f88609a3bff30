"""Tests for decoding raw records. All payloads, including the corrupt ones, are synthetic."""

import json
import math
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from staycast.functions.oversized import split_oversized
from staycast.operators.decoding import (
    decode_hotels,
    decode_readings,
    decode_weather,
    deduplicate_hotels,
)
from staycast.plans.archive import publish_weather_archive
from staycast.plans.feeds import decode_json_open, weather_feed
from staycast.sources.inputs import WEATHER_FIELDS
from tests import brute_force
from tests.support import assert_same_rows, records, collect_rows, read_table_rows


def collect_column(df, column):
    return [row[column] for row in df.orderBy("record_id").select(column).collect()]


def test_weather_rejection_reasons(spark):
    valid_payload = '{"lat":1,"lng":2}'
    cases = {
        None: "null_value",
        "": "blank",
        " \t\r\n": "blank",
        " ": "malformed",
        "}": "malformed",
        "{'lat':1,'lng':2}": "malformed",
        '{"lat":NaN,"lng":2}': "malformed",
        valid_payload + " x": "malformed",
        valid_payload + "]": "malformed",
        valid_payload + ",1]": "malformed",
        f"{valid_payload},{valid_payload}": "malformed",
        "null": "not_object",
        f"[{valid_payload}]": "not_object",
        "{}": "bad_coordinates",
        '{"Lat":1,"lng":2}': "bad_coordinates",
        '{"lat":true,"lng":2}': "bad_coordinates",
        '{"lat":1e999,"lng":2}': "bad_coordinates",
        '{"lat":1,"lng":2,"lat":91}': "bad_coordinates",
        '{"lat":91,"lng":2,"lat":1}': None,
        '\n{"l\\u0061t":" -90 ","lng":1.8E2,"x":{"y":1,"y":2}} ': None,
    }
    decoded_df = decode_weather(records(spark, *cases))
    assert collect_column(decoded_df, "reason") == list(cases.values())
    assert [cell is None for cell in collect_column(decoded_df, "geohash")] == [
        reason is not None for reason in cases.values()
    ]


def test_hotel_rejection_reasons(spark):
    hotels = [
        {},
        {"geohash": None},
        {"geohash": "u09"},
        {"geohash": 12345},
        {"Geohash": "u09wh"},
        {"geohash": " U09"},
    ]
    assert collect_column(decode_hotels(records(spark, *hotels)), "reason") == [
        "bad_geohash"
    ] * 5 + [None]


def parse_json_exact(text):
    return json.loads(text, parse_float=Decimal, parse_int=Decimal)


def test_oversized_payloads_must_be_valid_json_objects(spark):
    nested_array = "[" * 2000 + "]" * 2000
    prefix = f'{{"lat":1,"lng":2,"deep":{nested_array}'
    suffixes = (
        "",
        "]",
        "}}",
        "} x",
        "}{}",
        ",}",
        ',"a":NaN}',
        ',"a":01}',
        ',"a":"\n"}',
        ',"a}',
    )
    malformed = [prefix + suffix for suffix in suffixes]
    wide_payload = prefix + "".join(f',"field{n}":{n}' for n in range(100_000)) + "}"
    decoded_df = decode_weather(records(spark, *malformed, nested_array, wide_payload))
    assert collect_column(decoded_df, "reason") == ["malformed"] * len(malformed) + [
        "not_object",
        None,
    ]


def test_deduplication_ignores_number_formatting(spark):
    rng = random.Random(1)
    numbers = [
        Decimal(f"{rng.getrandbits(bits)}e{exponent}")
        for bits in (3, 40, 126, 140)
        for exponent in range(-45, 45, 2)
    ]
    literals = [f"{number:{fmt}}" for number in numbers for fmt in ("f", "e", ".60f")]
    raw_df = records(
        spark, *(f'{{"Id":{literal},"geohash":"u09wh"}}' for literal in literals)
    )
    hotels = deduplicate_hotels(decode_hotels(raw_df)).collect()
    assert sorted(parse_json_exact(row.hotel)["id"] for row in hotels) == sorted(
        set(numbers)
    )
    assert all(
        Decimal(row.hotel_id) == parse_json_exact(row.hotel)["id"] for row in hotels
    )


def test_regular_payloads_bypass_python_fallback(spark):
    payloads = [
        {"Name": "é😀\\ud83d", "n": [10**37, -2.5]},
        '{"lng":1.8E2,"lat":-25e-1}',
        {"note": "long " * 5000},
        "{",
    ]
    splits = records(spark, *payloads).select(split_oversized(F.col("value"))).collect()
    assert splits == [(None,)] * len(payloads)


def test_unpaired_surrogates_pass_through(spark):
    notes = ["\ud83d", "a\ude00", "\\\ud83d", "😀é", "\\ud83d", "\\ud83d\ude00"]
    decoded_df = decode_weather(
        records(spark, *({"lat": 1, "lng": 2, "note": note} for note in notes))
    )
    assert [
        json.loads(weather)["note"] for weather in collect_column(decoded_df, "weather")
    ] == notes


def test_only_invalid_fields_are_set_to_null(spark):
    payload = {
        "lng": "1d",
        "lat": " 1e1 ",
        "avg_tmpr_f": "1e999",
        "avg_tmpr_c": 3,
        "wthr_date": 20230801,
    }
    payload |= {"year": 2**31, "month": "08", "day": 1.0}
    [row] = decode_readings(records(spark, payload)).select(*WEATHER_FIELDS).collect()
    assert tuple(row) == (None, 10.0, None, 3.0, None, None, 8, None)


def test_plain_reading_fast_path_matches_full_parse(spark, sample_dir):
    raw_df = weather_feed(spark, sample_dir)
    original_df = decode_weather(raw_df)
    padded_df = decode_weather(
        raw_df.withColumn("value", F.concat("value", F.lit(" ")))
    )
    assert original_df.filter("plain").count() > raw_df.count() / 2
    assert padded_df.filter("plain").isEmpty()
    columns = [
        "record_id",
        "reason",
        "geohash",
        *WEATHER_FIELDS,
        "to_json(parse_json(weather)) AS weather",
    ]
    assert_same_rows(original_df.selectExpr(*columns), padded_df.selectExpr(*columns))


def test_hotels_are_deduplicated_by_parsed_json(spark):
    duplicate_payloads = [
        '{"Id":"1","geohash":"u09wh","x":{"a":100,"b":"é"}}',
        '{ "x":{"b":"\\u00e9","a":1e2}, "geohash":"u09wh", "Id":"1", "City":null, "name":"overwritten"}',
    ]
    distinct_payloads = [
        {"geohash": "u09wh"} | fields
        for fields in ({"Id": 1}, {"Id": "1"}, {"Id": "1", "x": None})
    ]
    hotels_df = deduplicate_hotels(
        decode_hotels(records(spark, *duplicate_payloads, *distinct_payloads))
    )
    assert sorted(row.copies for row in hotels_df.collect()) == [1, 1, 1, 2]


@pytest.mark.parametrize("tables", ["awkward_dir", "sample_dir"])
def test_open_schema_decoding_preserves_undeclared_fields(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    expected = {
        (source, row["record_id"], name): value
        for source, declared_fields in (
            ("weather", WEATHER_FIELDS),
            ("hotel", [*brute_force.RENAMED_FIELDS, "geohash"]),
        )
        for row in read_table_rows(data_dir, f"{source}_records")
        for name, value in (brute_force.parse_object(row["value"]) or {}).items()
        if name not in declared_fields
    }
    json_types = {
        str: "string",
        int: "number",
        float: "number",
        bool: "boolean",
        list: "array",
        dict: "object",
    }
    rows = decode_json_open(spark, data_dir).collect()
    assert sorted(row[:3] for row in rows) == sorted(expected)
    for row in rows:
        value = expected[row[:3]]
        json_type = json_types.get(type(value), "null")
        assert (row.json_type, json.loads(row.json_text)) == (json_type, value)
        assert row.text_value == (
            brute_force.as_text(value) if json_type in ("string", "boolean") else None
        )
        assert row.number_value == (value if json_type == "number" else None)
        assert row.members == (len(value) if json_type in ("array", "object") else None)


def test_published_readings_round_trip(spark, awkward_dir):
    def null_if_non_finite(value):
        return None if isinstance(value, float) and not math.isfinite(value) else value

    readings = read_table_rows(awkward_dir, "weather_readings")
    expected = {
        str(row["reading_id"]): [
            (name, null_if_non_finite(row[name])) for name in WEATHER_FIELDS
        ]
        for row in readings
    }
    published = collect_rows(publish_weather_archive(spark, awkward_dir))
    assert len(published) == len(expected)
    assert {
        row["key"]: list(brute_force.parse_object(row["value"]).items())
        for row in published
    } == expected
    assert {
        row["key"]: [(name, row[name]) for name in WEATHER_FIELDS] for row in published
    } == expected
