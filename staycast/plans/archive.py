"""Jobs that store, publish or maintain the typed weather archive."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staycast.functions import geohash
from staycast.operators.changes import get_latest_records
from staycast.operators.decoding import decode_readings
from staycast.operators.encoding import encode_json
from staycast.operators.matching import TILE_LENGTH, HotelIndex
from staycast.session import estimate_task_count
from staycast.sources.archive import (
    dated_readings,
    read_hotel_directory,
    locate,
    located_readings,
)
from staycast.sources.inputs import WEATHER_FIELDS, read_table, ensure_min_parallelism
from staycast.sources.records import Folder
from staycast.sources.scratch import output_folder
from staycast.sources.table import Table

_BACKFILL_COLUMNS = [
    "reading_id",
    "hotel_id",
    "precision",
    "geohash",
    "hotel_geohash",
    "wthr_date",
    "avg_tmpr_c",
    "hotel_name",
    "weather_date",
]

# Buckets are hash-partitioned across tasks, so each task needs many of them to balance the load.
_BUCKETS_PER_TASK = 256


def store_matches(
    table: Table,
    readings: DataFrame,
    index: HotelIndex,
    columns: list[str],
    partitions: Sequence | None = None,
) -> None:
    """Overwrite a partitioned table, or the given partitions, with the readings' matches."""
    # Avoid a shuffle after the join fans out. A broadcast join preserves partitioning, so the readings are
    # clustered first; a salted join balances its tasks by output size, so its result is written as is.
    matches = index.match(
        table.cluster(readings) if index.entries.is_small else readings
    )
    table.replace(matches.select(columns), partitions, clustered=True)


def backfill_archive_matches(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    dates: Sequence[date] | None = None,
) -> DataFrame:
    """Match the archive to the hotel directory and write one row per reading and hotel, partitioned by date.

    With ``dates``, only those dates' rows are overwritten. Readings without valid coordinates go to
    the table ``unlocated_readings``.
    """
    out_dir = output_folder(spark, out_dir)
    date_filter = (
        F.lit(True)
        if dates is None
        else F.col("wthr_date").isin([day.isoformat() for day in dates])
    )
    readings = read_table(spark, data_dir, "weather_readings").filter(date_filter)

    unlocated = readings.filter(
        ~geohash.has_valid_coordinates("lat", "lng").eqNullSafe(True)
    )
    Table(spark, f"{out_dir}/unlocated_readings").merge(
        unlocated,
        lambda existing, incoming: existing.filter(date_filter.isNull() | ~date_filter)
        .union(incoming)
        .hint("rebalance"),
    )

    index = HotelIndex.of(
        read_hotel_directory(spark, data_dir).selectExpr(
            "hotel_id", "hotel_geohash", "name AS hotel_name"
        )
    )
    table = Table(
        spark,
        f"{out_dir}/archive_matches",
        partition_by="weather_date",
        split_by="reading_id",
    )
    store_matches(table, locate(readings), index, _BACKFILL_COLUMNS, dates)
    return table.read().drop("weather_date")


def archive_as_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every archived reading, including invalid ones, as a JSON record keyed by its id."""
    readings = ensure_min_parallelism(read_table(spark, data_dir, "weather_readings"))
    return encode_json(
        readings,
        F.col("reading_id"),
        list(WEATHER_FIELDS),
        keep=[F.col("reading_id").alias("record_id"), "sent_at"],
    )


def publish_weather_archive(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay the archive into a folder that the enrichment job can stream, and return the decoded records.

    Reruns are idempotent: only readings missing from the folder are appended.
    """
    sink = Folder(f"{output_folder(spark, out_dir)}/published_weather")
    sink.append(sink.undelivered(archive_as_records(spark, data_dir)))
    return decode_readings(sink.read_snapshot(spark)).select(
        "key", "value", *WEATHER_FIELDS
    )


def _get_latest_readings(readings: DataFrame, num_partitions: int) -> DataFrame:
    """Return the latest reading per location and day, with the sum of its ``versions``.

    Selecting the latest record sorts each partition, so rows are repartitioned first. To handle skew,
    keys are salted and deduplicated in two stages: per salt, then across salts.
    """
    keys = ["lat", "lng", "weather_date"]
    order_cols = ["sent_at", "reading_id"]
    versions = F.sum("versions").alias("versions")
    salted = readings.withColumn(
        "piece", F.pmod(F.xxhash64("reading_id"), F.lit(num_partitions))
    )
    latest_per_salt = get_latest_records(
        _repartition_by_key_hash(salted, [*keys, "piece"], num_partitions),
        [*keys, "piece", "lot"],
        order_cols,
        versions,
    )
    candidates = _repartition_by_key_hash(
        latest_per_salt.drop("piece"), keys, num_partitions
    )
    return get_latest_records(candidates, [*keys, "lot"], order_cols, versions).drop(
        "lot"
    )


def _repartition_by_key_hash(
    df: DataFrame, keys: list[str], num_partitions: int
) -> DataFrame:
    """Repartition by ``lot``, a hash bucket of the keys. Spark would shuffle again if grouping by doubles alone."""
    return df.withColumn(
        "lot", F.pmod(F.xxhash64(*keys), F.lit(num_partitions * _BUCKETS_PER_TASK))
    ).repartition(num_partitions, "lot")


def upsert_readings(table: Table, readings: DataFrame) -> None:
    """Upsert a batch of dated readings into a table of the current reading per location and day.

    Batches may arrive out of order, repeat and overlap. To avoid double counting, the table also holds
    a marker row (id and date only) for every processed reading, which :func:`current_readings` filters out.
    """

    def merge_batch(existing: DataFrame, incoming: DataFrame) -> DataFrame:
        num_partitions = estimate_task_count(existing.unionByName(incoming))
        markers = existing.filter(F.isnull("versions")).select(
            "reading_id", "weather_date"
        )
        processed_ids = (
            markers.select("reading_id")
            .repartition(num_partitions, "reading_id")
            .hint("merge")
        )
        new_readings = incoming.repartition(num_partitions, "reading_id").join(
            processed_ids, "reading_id", "left_anti"
        )
        current = _get_latest_readings(
            existing.filter(F.isnotnull("versions")).unionByName(new_readings),
            num_partitions,
        )
        all_markers = markers.union(new_readings.select(markers.columns))
        return current.select(incoming.columns).unionByName(
            all_markers, allowMissingColumns=True
        )

    columns = [
        "reading_id",
        "lat",
        "lng",
        "weather_date",
        "avg_tmpr_f",
        "avg_tmpr_c",
        "sent_at",
        "1L AS versions",
    ]
    table.merge(readings.selectExpr(*columns), merge_batch)


def current_readings(table: Table) -> DataFrame:
    """Return the current reading per location and day, with its number of ``versions``."""
    return table.read().filter(F.isnotnull("versions"))


def upsert_latest_readings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, loads: int = 2
) -> DataFrame:
    """Upsert the latest reading per location and day, loading the archive in equal ``sent_at`` intervals."""
    readings = dated_readings(spark, data_dir)
    table = Table(
        spark,
        f"{output_folder(spark, out_dir)}/latest_readings",
        partition_by="weather_date",
    )
    sent_times = read_table(spark, data_dir, "weather_readings").selectExpr(
        "unix_micros(sent_at) AS micros"
    )
    min_micros, max_micros = sent_times.selectExpr(
        "coalesce(min(micros), 0)", "coalesce(max(micros), 0)"
    ).first()
    interval_micros = (max_micros - min_micros) // loads + 1
    for batch_index in range(loads):
        start, end = (
            F.timestamp_micros(F.lit(min_micros + interval_micros * step))
            for step in (batch_index, batch_index + 1)
        )
        upsert_readings(
            table,
            readings.filter((F.col("sent_at") >= start) & (F.col("sent_at") < end)),
        )
    return current_readings(table)


class BoundingBox(NamedTuple):
    """A bounding box in degrees, with inclusive bounds. It crosses the antimeridian if west > east."""

    south: float
    north: float
    west: float
    east: float

    def overlaps(
        self, south: Column, north: Column, west: Column, east: Column
    ) -> Column:
        """Return whether this box intersects another box that does not cross the antimeridian."""
        within_west_bound = east >= self.west
        within_east_bound = west <= self.east
        overlaps_longitude = (
            within_west_bound | within_east_bound
            if self.west > self.east
            else within_west_bound & within_east_bound
        )
        return (north >= self.south) & (south <= self.north) & overlaps_longitude


SOUTH_PACIFIC = BoundingBox(south=-30.0, north=10.0, west=170.0, east=-150.0)


def geohash_archive_table(spark: SparkSession, out_dir: str) -> Table:
    """Return the readings table, partitioned by tile and sorted by geohash."""
    return Table(
        spark,
        f"{out_dir}/located_readings",
        partition_by="tile",
        sort_by=["geohash"],
        split_by="reading_id",
    )


def read_area(table: Table, area: BoundingBox) -> DataFrame:
    """Read the stored readings inside the area. Partition pruning limits the scan to overlapping tiles."""
    lat, lng = F.col("lat"), F.col("lng")
    tiles = table.read().filter(area.overlaps(**geohash.bounds("tile", TILE_LENGTH)))
    return tiles.filter(area.overlaps(lat, lat, lng, lng)).drop("tile")


def readings_in_box(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    area: Sequence[float] = SOUTH_PACIFIC,
) -> DataFrame:
    """Write the archive partitioned by geohash tile, and return the readings in ``area`` (south, north, west, east)."""
    tile = F.substring("geohash", 1, TILE_LENGTH).alias("tile")
    readings = located_readings(spark, data_dir)
    table = geohash_archive_table(spark, output_folder(spark, out_dir))
    table.replace(
        readings.select(
            "reading_id", "geohash", "lat", "lng", "wthr_date", "avg_tmpr_c", tile
        )
    )
    return read_area(table, BoundingBox(*area))
