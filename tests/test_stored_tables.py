"""Tests for the tables that batch jobs write and their behavior on reruns."""

import json
import random
from datetime import date

from staycast import cli
from staycast.operators.changes import snapshot_to_changes, get_active_hotels
from staycast.plans.archive import (
    BoundingBox,
    backfill_archive_matches,
    current_readings,
    geohash_archive_table,
    upsert_readings,
    publish_weather_archive,
    read_area,
    upsert_latest_readings,
)
from staycast.plans.cells import hotel_cell_map
from staycast.plans.directory import (
    current_entries,
    directory_ledger,
    forecast_corrections,
    index_ledger,
    merge_hotel_changes,
    refresh_hotel_index,
)
from staycast.plans.feeds import rejected_records
from staycast.plans.schemas import infer_payload_schema
from staycast.sources.archive import dated_readings
from staycast.sources.inputs import read_table
from staycast.sources.table import Table
from tests import awkward
from tests.support import (
    assert_same_rows,
    expected_result,
    physical_plan,
    query,
    write_tables,
)


def test_backfill_overwrites_only_selected_dates(spark, awkward_dir, tmp_path):
    backfill_archive_matches(spark, awkward_dir, tmp_path / "out")
    updated = dict(awkward.tables())
    updated["hotels"] = updated["hotels"][:50]
    updated["weather_readings"] = [
        row for row in updated["weather_readings"] if row["wthr_date"] != "2023-07-02"
    ]
    updated_dir = write_tables(tmp_path / "changed", **updated)

    result_df = backfill_archive_matches(
        spark, updated_dir, tmp_path / "out", [date(2023, 7, 1), date(2023, 7, 2)]
    )

    unlocated_df = Table(spark, tmp_path / "out/unlocated_readings").read()
    date_filter = "coalesce(wthr_date, '') IN ('2023-07-01', '2023-07-02')"
    for data_dir, condition in (
        (updated_dir, date_filter),
        (awkward_dir, f"NOT {date_filter}"),
    ):
        expected_matches = query(
            data_dir, f"SELECT reading_id, hotel_id FROM matches WHERE {condition}"
        )
        assert_same_rows(
            result_df.filter(condition).select("reading_id", "hotel_id"),
            expected_matches,
        )
        expected_unlocated = query(
            data_dir,
            f"FROM weather_readings ANTI JOIN readings USING (reading_id) WHERE {condition}",
        )
        assert_same_rows(unlocated_df.filter(condition), expected_unlocated)


def test_upsert_readings_handles_out_of_order_duplicate_and_overlapping_batches(
    spark, awkward_dir, tmp_path
):
    table = Table(spark, tmp_path, partition_by="weather_date")
    for batch_filter in (
        "reading_id > 900",
        "reading_id < 400",
        "reading_id > 900",
        "reading_id BETWEEN 300 AND 1000",
    ):
        upsert_readings(table, dated_readings(spark, awkward_dir).filter(batch_filter))
    assert_same_rows(
        current_readings(table), expected_result(upsert_latest_readings, awkward_dir)
    )


def test_hotel_change_merge_is_order_independent_and_idempotent(
    spark, awkward_dir, tmp_path
):
    ledger = directory_ledger(spark, tmp_path)
    changes_df = read_table(spark, awkward_dir, "hotel_changes")
    batches = [
        changes_df.filter(f"change_id % 3 = {batch_id}") for batch_id in (0, 1, 2, 1)
    ]
    for batch_df in random.Random(1).sample(
        [snapshot_to_changes(read_table(spark, awkward_dir, "hotels")), *batches], 5
    ):
        ledger.add(batch_df)
    assert_same_rows(
        get_active_hotels(ledger.read()),
        expected_result(merge_hotel_changes, awkward_dir),
    )


def test_index_refresh_equals_full_rebuild(spark, awkward_dir, tmp_path):
    refresh_hotel_index(spark, awkward_dir, tmp_path)
    rebuild_sql = """SELECT cell, hotel_id, name, country, city, address, latitude, longitude, hotel_geohash
                 FROM all_entries JOIN updated_hotels USING (hotel_id) WHERE edition = 'updated'"""
    assert_same_rows(
        current_entries(index_ledger(spark, tmp_path)), query(awkward_dir, rebuild_sql)
    )
    assert refresh_hotel_index(spark, awkward_dir, tmp_path).isEmpty()


def test_incremental_match_corrections_equal_full_recompute(
    spark, awkward_dir, tmp_path
):
    initial_tables = awkward.tables() | {
        "hotel_changes": awkward.tables()["hotel_changes"][:120]
    }
    recompute_sql = """SELECT reading_id, geohash, hotel_id, "precision", left(geohash, 1) AS tile
                   FROM all_matches WHERE edition = 'updated'"""
    for data_dir in (write_tables(tmp_path / "earlier", **initial_tables), awkward_dir):
        forecast_corrections(spark, data_dir, tmp_path / "out")
        assert_same_rows(
            Table(spark, tmp_path / "out/matches").read(),
            query(data_dir, recompute_sql),
        )


def test_read_area_prunes_tile_partitions(spark, awkward_dir, tmp_path):
    cli.main(
        [
            "run",
            "readings_in_box",
            "--data",
            awkward_dir,
            "--out",
            str(tmp_path),
            "--set",
            "area=[0, 1, 0, 1]",
        ]
    )
    area_df = read_area(
        geohash_archive_table(spark, tmp_path),
        BoundingBox(south=0, north=45, west=0, east=11.25),
    )
    expected_sql = "SELECT reading_id FROM readings WHERE lat BETWEEN 0 AND 45 AND lng BETWEEN 0 AND 11.25"
    assert_same_rows(area_df.select("reading_id"), query(awkward_dir, expected_sql))
    assert "PartitionFilters: []" not in physical_plan(area_df)


def test_cell_map_exports_closed_polygons_and_overwrites_previous_output(
    spark, awkward_dir, tmp_path
):
    hotel_cell_map(spark, awkward_dir, tmp_path)
    cells = {
        row.cell: row for row in hotel_cell_map(spark, awkward_dir, tmp_path).collect()
    }
    features = [
        json.loads(row.value)
        for row in spark.read.text(f"{tmp_path}/hotel_cell_map").collect()
    ]
    assert sorted(feature["properties"]["cell"] for feature in features) == sorted(
        cells
    )
    for feature in features:
        cell, count, south, north, west, east = cells[feature["properties"]["cell"]]
        ring = [
            [west, south],
            [east, south],
            [east, north],
            [west, north],
            [west, south],
        ]
        geometry = {"type": "Polygon", "coordinates": [ring]}
        assert feature == {
            "type": "Feature",
            "geometry": geometry,
            "properties": {"cell": cell, "hotel_count": count},
        }
