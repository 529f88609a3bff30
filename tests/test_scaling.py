"""Tests for write volume, shuffles and partition sizes as input size or skew increases. All rows are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from staycast.operators.joins import BROADCAST_BYTES_SETTING
from staycast.operators.matching import HotelIndex
from staycast.operators.similarity import group_similar_names_nearby
from staycast.plans.archive import backfill_archive_matches
from staycast.plans.coverage import hotel_coverage, match_distance_profile
from staycast.plans.distances import interpolate_hotel_temperature
from staycast.plans.hotel_weather import hotel_warm_spells, hotel_weather_gaps
from staycast.plans.lookups import cell_lookup, fallback_lookup, hotels_by_cell
from staycast.streaming.live_hotels import stream_live_hotel_matches
from staycast.streaming.live_weather import (
    stream_hotel_current_weather,
    stream_hotel_daily_weather,
)
from tests.brute_force import geohash
from tests.support import (
    START,
    append_input_file,
    make_record,
    recorded_writes,
    setting,
    write_tables,
)


def reading(number, lat, lng, day=1):
    weather = {"wthr_date": f"2023-06-0{day}", "avg_tmpr_c": 30.0}
    return {"reading_id": number, "lat": lat, "lng": lng, "sent_at": START} | weather


def as_record(row):
    return make_record(
        row["reading_id"],
        {name: value for name, value in row.items() if name != "sent_at"},
    )


def hotel(number, lat, lng):
    return {
        "hotel_id": number,
        "latitude": lat,
        "longitude": lng,
        "geohash": geohash(lat, lng),
    }


def generate_coordinates(seed, count, max_offset_degrees):
    rng = random.Random(seed)
    return [
        (
            42.6 + rng.uniform(0, max_offset_degrees),
            -5.6 + rng.uniform(0, max_offset_degrees),
        )
        for _ in range(count)
    ]


@pytest.mark.parametrize("job", [hotel_weather_gaps, hotel_warm_spells, hotel_coverage])
def test_output_partitions_are_balanced_with_skewed_cell(spark, tmp_path, job):
    coordinates = generate_coordinates(1, 20, 30)
    hotels = [hotel(n, *coordinates[0 if n % 3 == 0 else n % 20]) for n in range(3000)]
    readings = [reading(n, *coordinates[n % 20], day=1 + n // 20) for n in range(60)]
    by_partition = job(
        spark, write_tables(tmp_path, hotels=hotels, weather_readings=readings)
    ).groupBy(F.spark_partition_id())
    partition_sizes = [row["count"] for row in by_partition.count().collect()]
    assert max(partition_sizes) <= 2 * sum(partition_sizes) / 8


@pytest.mark.parametrize("job", [match_distance_profile, interpolate_hotel_temperature])
def test_dense_cell_pairs_are_not_materialized(spark, tmp_path, job):
    hotels = [
        hotel(n, *point) for n, point in enumerate(generate_coordinates(1, 300, 0.01))
    ]
    readings = [
        reading(n, *point) for n, point in enumerate(generate_coordinates(2, 300, 0.01))
    ]
    with recorded_writes() as writes:
        assert job(
            spark, write_tables(tmp_path, hotels=hotels, weather_readings=readings)
        ).count()
    assert sum(write.rows for write in writes) < 10 * 300


def test_similarity_grouping_scales_linearly_for_sequential_names(spark):
    def count_memberships(n_names):
        name_expr = (
            "format_string('grand palace seaside residence apartment %05d', id) AS name"
        )
        return group_similar_names_nearby(
            spark.range(n_names).selectExpr("id", name_expr, "1D AS lat", "2D AS lng"),
            0.2,
        ).count()

    assert count_memberships(4000) <= 2.2 * count_memberships(2000)


def test_lookups_skip_cells_without_readings_and_chunk_long_lists(spark, tmp_path):
    hotels = [hotel(n, 0.0, 0.0) for n in range(25)] + [hotel(25, 42.6, -5.6)]
    data_dir = write_tables(
        tmp_path, hotels=hotels, weather_readings=[reading(1, 42.6, -5.6)]
    )
    for job in (cell_lookup, fallback_lookup):
        with recorded_writes() as writes:
            assert job(spark, data_dir).first().hotel_ids == "25"
        assert [write.rows for write in writes] == [1]
    chunks = (
        hotels_by_cell(spark, data_dir, chunk_size=10)
        .filter("cell = 's00'")
        .orderBy("chunk")
        .collect()
    )
    assert [(row.hotel_count, row.hotel_ids.count(",") + 1) for row in chunks] == [
        (25, 10),
        (25, 10),
        (25, 5),
    ]
    assert ",".join(row.hotel_ids for row in chunks) == ",".join(map(str, range(25)))


@pytest.mark.parametrize(
    "job",
    [
        stream_hotel_daily_weather,
        stream_hotel_current_weather,
        stream_live_hotel_matches,
    ],
)
def test_micro_batch_writes_are_proportional_to_new_readings(spark, tmp_path, job):
    coordinates = generate_coordinates(1, 200, 40)
    hotels, readings = (
        [make_row(n, *point) for n, point in enumerate(coordinates)]
        for make_row in (hotel, reading)
    )
    hotel_records = [
        make_record(row["hotel_id"], {"Id": row["hotel_id"], "geohash": row["geohash"]})
        for row in hotels
    ]
    data_dir = write_tables(tmp_path / "in", hotels=hotels)
    out_dir = str(tmp_path / "out")
    for batch in (readings, [reading(200, *coordinates[0])]):
        append_input_file(data_dir, "hotel_records", hotel_records)
        append_input_file(data_dir, "weather_readings", batch)
        append_input_file(data_dir, "weather_records", list(map(as_record, batch)))
        with recorded_writes() as writes:
            assert job(spark, data_dir, out_dir).count() >= 200
        rows_written = sum(
            write.rows for write in writes if write.path.startswith(out_dir)
        )
        assert len(batch) <= rows_written <= 3 * len(batch)


def test_micro_batch_prunes_tile_partitions_of_large_index(spark):
    hotels_df = spark.range(1000).selectExpr(
        "id AS hotel_id", "IF(id < 2, 'ezs40', 'u09wh') AS hotel_geohash"
    )
    with setting(spark, BROADCAST_BYTES_SETTING, "1000"):
        index = HotelIndex.of(hotels_df).for_streaming()
        readings_df = spark.sql("SELECT 'ezs42' AS geohash")
        with recorded_writes() as writes:
            assert index.narrowed_to(readings_df).match(readings_df).count() == 2
    assert {
        file.split("/")[-2]
        for write in writes
        for file in write.inputs
        if "tile=" in file
    } == {"tile=ez"}


def test_backfill_does_not_shuffle_after_fan_out_join(
    spark, awkward_dir, no_broadcasts
):
    with recorded_writes() as writes:
        backfill_archive_matches(spark, awkward_dir)
    plan_above_join, join_node, _ = writes[-1].plan.partition("SortMergeJoin")
    assert join_node and "Exchange" not in plan_above_join
