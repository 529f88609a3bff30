"""Tests that streaming jobs converge to the same result regardless of input order, batching and restarts."""

import random
import time
from concurrent.futures import ThreadPoolExecutor

import pytest

from staycast.catalog import discover_jobs
from staycast.expected import get_expected_sql
from staycast.streaming.live_hotels import stream_live_hotel_matches
from staycast.streaming.live_weather import stream_temperature_jumps
from staycast.streaming.monitoring import stream_late_readings, stream_sender_sessions
from tests.support import START, append_input_file, make_record, write_tables

STREAMING_JOBS = [
    job
    for job in discover_jobs().values()
    if ".streaming." in job.__module__ and get_expected_sql(job)
]


def test_hotel_added_mid_stream_is_matched_to_weather(spark, tmp_path):
    reading = {"lat": 42.6, "lng": -5.6}
    far_hotels = [make_record(1, {"Id": "far", "geohash": "ezs00"})]
    data_dir = write_tables(
        tmp_path / "in",
        weather_records=[make_record(1, reading, hours=1)],
        hotel_records=far_hotels,
    )
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            stream_live_hotel_matches,
            spark,
            data_dir,
            tmp_path / "out",
            interval="0 seconds",
        )
        while not (future.done() or spark.streams.active):
            time.sleep(0.05)
        [streaming_query] = spark.streams.active
        try:
            streaming_query.processAllAvailable()
            append_input_file(
                data_dir, "weather_records", [make_record(2, reading, hours=3)]
            )
            append_input_file(
                data_dir,
                "hotel_records",
                [make_record(2, {"Id": "near", "geohash": "ezs42"}, hours=2)],
            )
            streaming_query.processAllAvailable()
        finally:
            streaming_query.stop()
        assert sorted(future.result().select("record_id", "hotel_id").collect()) == [
            (1, "far"),
            (2, "near"),
        ]


def test_late_record_merges_two_sessions_at_exact_gap_threshold(spark, tmp_path):
    over_gap_hours = 36 + 1 / 3_600_000_000
    # The first record is sent in August and the others in September.
    records = [
        make_record(1, None, "a", 700),
        make_record(2, None, "a", 772),
        make_record(3, None, "a", 772 + over_gap_hours),
    ]
    data_dir = write_tables(tmp_path / "in", weather_records=records)
    assert stream_sender_sessions(spark, data_dir, tmp_path / "out").count() == 3
    append_input_file(data_dir, "weather_records", [make_record(4, None, "a", 736)])
    sessions_df = stream_sender_sessions(spark, data_dir, tmp_path / "out").orderBy(
        "first_sent_at"
    )
    assert [row.records for row in sessions_df.collect()] == [3, 1]


def test_alerts_are_emitted_updated_and_retracted(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in", hotels=[{"hotel_id": 1, "geohash": "ezs42"}]
    )

    def ingest_and_get_alerts(*readings):
        base_row = {"lat": 42.6, "lng": -5.6, "sent_at": START}
        rows = [
            base_row
            | {"reading_id": n, "wthr_date": f"2023-05-0{day}", "avg_tmpr_c": temp_c}
            for n, day, temp_c in readings
        ]
        append_input_file(data_dir, "weather_readings", rows)
        alerts = stream_temperature_jumps(spark, data_dir, tmp_path / "out").collect()
        return [(row.weather_date.day, row.previous_c, row.current_c) for row in alerts]

    assert ingest_and_get_alerts((10, 1, 10.0), (11, 2, 30.0)) == [(2, 10.0, 30.0)]
    assert ingest_and_get_alerts((12, 2, 25.0), (9, 1, 24.0)) == [(2, 10.0, 25.0)]
    assert ingest_and_get_alerts((13, 1, 17.0)) == []
