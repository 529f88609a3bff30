"""Tests for sink audits and late delivery. All payloads, including the corrupt ones, are synthetic."""

import json
import random

import pytest

from staycast.plans.archive import publish_weather_archive
from staycast.sources.table import Table
from tests.support import START, append_input_file, write_tables

# A reading in geohash cell ezs42.
READING = {"lat": 42.6, "lng": -5.6}


def test_republishing_appends_only_new_readings(spark, tmp_path):
    data_dir = write_tables(tmp_path / "in")
    for reading_id in (1, 2):
        append_input_file(
            data_dir, "weather_readings", [{"reading_id": reading_id, "sent_at": START}]
        )
        published_df = publish_weather_archive(spark, data_dir, tmp_path)
    assert sorted(row.key for row in published_df.collect()) == ["1", "2"]
