"""Tests for forecast storage size and per-task row counts. All data is synthetic."""

import random
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from staycast.operators.matching import HotelIndex
from staycast.plans.archive import (
    backfill_archive_matches,
    current_readings,
    upsert_readings,
)
from staycast.session import configure_for_weather
from staycast.sources.table import Table
from tests.support import START, make_record, recorded_stages, setting, write_tables

HOTELS, READINGS, NOTE_BYTES = 100, 200, 500


@pytest.fixture(scope="module")
def town_dir(tmp_path_factory):
    """Write input tables for a single geohash cell whose hotels have long, incompressible notes."""
    rng = random.Random(1)
    hotels = [
        make_record(
            n, {"Id": n, "geohash": "ezs42", "note": rng.randbytes(NOTE_BYTES).hex()}
        )
        for n in range(HOTELS)
    ]
    weather = [
        make_record(n, {"lat": 42.6, "lng": -5.6, "n": n}) for n in range(READINGS)
    ]
    return write_tables(
        tmp_path_factory.mktemp("town"), hotel_records=hotels, weather_records=weather
    )


@pytest.fixture
def snappy_session(spark):
    """Return a session with Snappy compression and automatic broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.parquet.compression.codec", "snappy")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "1")
    return session


def assert_notes_are_not_stored_per_forecast(output_dir):
    total_bytes = sum(
        file.stat().st_size for file in Path(output_dir).rglob("*.parquet")
    )
    assert 0 < total_bytes < HOTELS * READINGS * NOTE_BYTES / 2


def test_configure_for_weather_preserves_explicit_codec(spark):
    session = spark.newSession()
    codec_key = "spark.sql.parquet.compression.codec"
    session.conf.set(codec_key, "snappy")
    assert configure_for_weather(session).conf.get(codec_key) == "snappy"


def test_upsert_task_count_scales_with_input_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("staycast.session.ROWS_PER_TASK", 100)
    readings_df = spark.range(3000, numPartitions=1).selectExpr(
        *(
            "id AS reading_id",
            "IF(id % 3 = 0, 0D, id / 100D) AS lat",
            "IF(id % 2 = 0, 0D, DOUBLE('-0')) AS lng",
        ),
        *(
            "DATE'2023-06-01' AS weather_date",
            "1D AS avg_tmpr_f",
            "2D AS avg_tmpr_c",
            "TIMESTAMP(-id) AS sent_at",
        ),
    )
    table = Table(spark, tmp_path, partition_by="weather_date")
    with setting(spark, "spark.sql.shuffle.partitions", "1"), recorded_stages(
        spark
    ) as stages:
        upsert_readings(table, readings_df)
    rows_per_task = [
        stage.shuffled_in / stage.tasks
        for stage in stages
        if stage.shuffled_in and stage.shuffled_out
    ]
    assert rows_per_task and max(rows_per_task) <= 200
    current_rows = current_readings(table).collect()
    assert {row.reading_id: row.versions for row in current_rows} == {0: 1000} | {
        n: 1 for n in range(3000) if n % 3
    }


def test_large_match_task_count_scales_with_output_rows(
    spark, no_broadcasts, monkeypatch
):
    monkeypatch.setattr("staycast.operators.joins._OUTPUT_PER_TASK", 1000)
    geohash_expr = "IF(id % 3 = 0, 'ezs42', format_string('u%04d', id % 100))"
    index = HotelIndex.of(
        spark.range(300).selectExpr(
            "id AS hotel_id", f"{geohash_expr} AS hotel_geohash"
        )
    )
    matches_df = index.match(
        spark.range(3000).selectExpr("id", f"{geohash_expr} AS geohash")
    )
    partition_sizes = [
        row["count"]
        for row in matches_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 1000 * 100 + 2000 * 2
    assert max(partition_sizes) <= 4000


def test_backfill_limits_rows_sorted_per_task(
    spark, tmp_path, no_broadcasts, monkeypatch
):
    monkeypatch.setattr("staycast.operators.joins._OUTPUT_PER_TASK", 500)
    hotels = [{"hotel_id": n, "geohash": "ezs42"} for n in range(20)]
    base_row = {"lat": 42.6, "lng": -5.6, "sent_at": START}
    readings = [
        base_row | {"reading_id": n, "wthr_date": f"2023-06-0{1 + n % 2}"}
        for n in range(2000)
    ]
    data_dir = write_tables(tmp_path / "in", hotels=hotels, weather_readings=readings)
    assert backfill_archive_matches(spark, data_dir, tmp_path).count() == 20 * 2000
    rows_per_task = Counter()
    for file in (tmp_path / "archive_matches").rglob("*.parquet"):
        rows_per_task[file.name.split("-")[1]] += pq.read_metadata(file).num_rows
    assert max(rows_per_task.values()) <= 2000


def test_table_limits_rows_per_file(spark, tmp_path):
    df = spark.range(600, numPartitions=1).selectExpr("id", "id % 2 AS part")
    Table(spark, tmp_path, partition_by="part", rows_per_file=100).replace(
        df, clustered=True
    )
    assert [
        pq.read_metadata(file).num_rows for file in tmp_path.rglob("*.parquet")
    ] == [100] * 6


def test_backfill_sorts_fewer_rows_per_task_with_long_hotel_names(
    spark, tmp_path, no_broadcasts, monkeypatch
):
    monkeypatch.setattr("staycast.operators.joins._OUTPUT_PER_TASK", 5000)
    hotels = [{"hotel_id": n, "geohash": "ezs42", "name": "x" * 4000} for n in range(5)]
    base_row = {"lat": 42.6, "lng": -5.6, "wthr_date": "2023-06-01", "sent_at": START}
    readings = [base_row | {"reading_id": n} for n in range(2000)]
    data_dir = write_tables(tmp_path / "in", hotels=hotels, weather_readings=readings)
    assert backfill_archive_matches(spark, data_dir, tmp_path).count() == 5 * 2000
    assert (
        max(
            pq.read_metadata(file).num_rows
            for file in (tmp_path / "archive_matches").rglob("*.parquet")
        )
        <= 750
    )
