import json

import pytest

from staycast.operators.joins import BROADCAST_BYTES_SETTING
from staycast.operators.matching import HotelIndex, build_occupancy_index
from staycast.plans.lookups import archive_matches
from tests.support import assert_same_rows, physical_plan, setting


@pytest.mark.parametrize(
    "hotel_geohashes, expected",
    [
        pytest.param(
            ["ezs42", "ezs40", "ezs00"],
            [("ezs42", 5)],
            id="a finer match hides coarser ones",
        ),
        pytest.param(
            ["ezs40", "ezs41", "ezs00"],
            [("ezs40", 4), ("ezs41", 4)],
            id="all hotels of the cell match",
        ),
        pytest.param(
            ["ezs00", "ezsé2"], [("ezs00", 3), ("ezsé2", 3)], id="the coarsest level"
        ),
        pytest.param(
            ["ezs4", "ezs42b"],
            [("ezs4", 4), ("ezs42b", 4)],
            id="other lengths never match at 5",
        ),
        pytest.param(
            ["EZS42", " ezs42", "ezs", "ezt42", None],
            [],
            id="no trimming, folding or neighbors",
        ),
        pytest.param([], [], id="no hotels"),
    ],
)
def test_geohash_precision_fallback(spark, hotel_geohashes, expected):
    hotels_df = spark.createDataFrame(
        [(cell,) for cell in hotel_geohashes], "hotel_geohash STRING"
    )
    matches_df = HotelIndex.of(hotels_df).match(spark.sql("SELECT 'ezs42' AS geohash"))
    assert (
        sorted(
            tuple(row)
            for row in matches_df.select("hotel_geohash", "precision").collect()
        )
        == expected
    )


def test_large_index_is_pruned_to_batch_cells(spark):
    hotels_df = spark.range(1000).selectExpr(
        "id AS hotel_id", "IF(id < 2, 'ezs40', 'u09wh') AS hotel_geohash"
    )
    index = HotelIndex.of(hotels_df)
    readings_df = spark.sql("SELECT 'ezs42' AS geohash")
    with setting(spark, BROADCAST_BYTES_SETTING, "1000"):
        pruned_index = index.narrowed_to(readings_df)
        assert pruned_index.entries.is_small and not index.entries.is_small
        assert_same_rows(pruned_index.match(readings_df), index.match(readings_df))


def test_occupancy_index_does_not_grow_with_invalid_geohashes(spark):
    invalid_char_expr = "decode(unhex(hex(id)), 'UTF-16BE')"
    geohash_expr = f"explode(array('ezs' || {invalid_char_expr}, {invalid_char_expr} || 'zs4')) AS hotel_geohash"
    hotels_df = spark.range(0x4E00, 0x5E00).selectExpr(geohash_expr)
    assert [
        (row.region, len(row.occupied))
        for row in build_occupancy_index(hotels_df).collect()
    ] == [("ezs", 1)]


def test_readings_are_column_pruned_and_joined_without_shuffle(spark, sample_dir):
    # Use small input splits to simulate a large table, which has a split for every core.
    with setting(spark, "spark.sql.files.maxPartitionBytes", "1k"):
        plan = physical_plan(archive_matches(spark, sample_dir))
    plan_above_scan, read_schema, _ = plan.partition(
        "ReadSchema: struct<reading_id:bigint,lng:double,lat:double>"
    )
    assert read_schema
    assert "Exchange" not in plan_above_scan
