import math
import random
from datetime import date

import pytest

from staycast.functions import dates, geohash
from staycast.plans.lookups import neighbor_attempts
from tests import brute_force


def encode_all(spark, coordinates, length):
    df = spark.createDataFrame(coordinates, "lat DOUBLE, lng DOUBLE")
    return [row[0] for row in df.select(geohash.encode("lat", "lng", length)).collect()]


def test_encodes_known_coordinates(spark):
    expected = {
        (42.6, -5.6): "ezs42",
        (57.64911, 10.40744): "u4pru",
        (0.0, 0.0): "s0000",
        (-5e-324, -1e-20): "7zzzz",
        (90.0, 180.0): "zzzzz",
        (-90.0, -180.0): "00000",
    }
    assert encode_all(spark, list(expected), 5) == list(expected.values())


def test_invalid_coordinates_encode_to_null(spark):
    coordinates = [
        (None, 0.0),
        (0.0, None),
        (math.nan, 0.0),
        (0.0, -math.inf),
        (90.0001, 0.0),
        (0.0, 1e300),
    ]
    assert encode_all(spark, coordinates, 5) == [None] * len(coordinates)


@pytest.mark.parametrize("length", [1, 4, 5, 9, 12])
def test_encoding_matches_bisection_at_and_near_cell_boundaries(spark, length):
    rng, (height, width) = random.Random(length), geohash.cell_size(length)
    coordinates = []
    for _ in range(1000):
        lat, lng = (
            rng.randint(0, int(180 / height)) * height - 90,
            rng.randint(0, int(360 / width)) * width - 180,
        )
        coordinates += [
            (lat, lng),
            *(
                (math.nextafter(lat, direction), math.nextafter(lng, direction))
                for direction in (-999, 999)
            ),
        ]
    assert encode_all(spark, coordinates, length) == [
        brute_force.geohash(*point, length) for point in coordinates
    ]


@pytest.mark.parametrize("length", [0, 13])
def test_rejects_invalid_lengths(length):
    with pytest.raises(ValueError):
        geohash.encode("lat", "lng", length)


def test_bounds_exactly_enclose_cell(spark):
    rng = random.Random(1)
    cells = [
        ("".join(rng.choices(geohash.ALPHABET, k=rng.randint(1, 5))),)
        for _ in range(500)
    ]
    for row in (
        spark.createDataFrame(cells, "cell STRING")
        .withColumns(geohash.bounds("cell"))
        .collect()
    ):
        padding = 12 - len(row.cell)
        inner_corner = math.nextafter(row.north, -999), math.nextafter(row.east, -999)
        assert brute_force.geohash(row.south, row.west, 12) == row.cell + "0" * padding
        assert brute_force.geohash(*inner_corner, 12) == row.cell + "z" * padding


def test_neighbors_wrap_at_antimeridian_but_not_at_pole(spark):
    attempts_df = neighbor_attempts(
        spark.createDataFrame([("zzzzz",)], "geohash STRING")
    )
    neighbors = {
        row.cell
        for row in attempts_df.filter("attempt = 1 AND cell IS NOT NULL").collect()
    }
    assert neighbors == {"zzzzy", "zzzzx", "zzzzw", "bpbpb", "bpbp8"}


def test_parse_strict_date_accepts_only_valid_iso_dates(spark):
    date_strings = [
        "2024-02-29",
        "2023-02-29",
        "0000-01-01",
        "2023-1-01",
        "2023-01-01 ",
        "2023-01-01\n",
        "+2023-01-01",
        None,
    ]
    parsed_df = spark.createDataFrame(
        [(text,) for text in date_strings], "text STRING"
    ).select(dates.parse_strict_date("text"))
    assert [row[0] for row in parsed_df.collect()] == [date(2024, 2, 29)] + [None] * 7
