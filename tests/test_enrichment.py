"""End-to-end tests for the enrichment stream, from raw input to raw output records. All payloads are synthetic."""

import json
import logging
import os
import signal
import threading
from collections import Counter
from dataclasses import replace

import pytest

from staycast import cli
from staycast.sources.table import Table
from tests import brute_force
from tests.support import read_table_rows

# A reading in geohash cell ezs42.
READING = {"lat": 42.6, "lng": -5.6}


def assert_all_forecasts(rows, data_dir):
    expected = brute_force.forecasts(
        read_table_rows(data_dir, "weather_records"),
        read_table_rows(data_dir, "hotel_records"),
    )
    actual = Counter(
        (row.key, brute_force.canonical_json(brute_force.parse_object(row.value)))
        for row in rows
    )
    assert actual and actual == Counter(
        (key, brute_force.canonical_json(value)) for key, value in expected
    )


def test_cli_lists_and_runs_jobs(spark, awkward_dir, tmp_path, capsys):
    cli.main(["list"])
    assert "hotel_weather_gaps" in capsys.readouterr().out
    date_range_args = ["--set", "first_day=2020-01-01", "--set", "last_day=2020-01-03"]
    cli.main(
        [
            "run",
            "hotel_weather_gaps",
            "--data",
            awkward_dir,
            "--result",
            f"{tmp_path}/gaps",
            *date_range_args,
        ]
    )
    assert {row.days for row in spark.read.parquet(f"{tmp_path}/gaps").collect()} == {3}
    with pytest.raises(SystemExit):
        cli.main(
            ["run", "hotel_weather_gaps", "--data", awkward_dir, "--set", "colour=1"]
        )
