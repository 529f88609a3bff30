"""Geohash matching: a reading matches all hotels in its finest enclosing cell that contains any.

Readings have a 5-character ``geohash``, and hotels have a ``hotel_geohash``, which is trusted as is.
Matching has two steps. :func:`resolve_cells` selects each reading's cell without a shuffle and without
adding rows, so reports can aggregate by cell before joining hotels. :func:`explode_matches`
then fans out to the hotels, only where individual reading-hotel pairs are needed.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staycast.functions import geohash
from staycast.operators.joins import Lookup
from staycast.sources.scratch import materialize, new_folder
from staycast.sources.table import Table

PRECISION_LEVELS = (5, 4, 3)

MIN_HOTEL_GEOHASH_LENGTH = 4

# Geohash prefix length used to partition tables by location. Each tile is about 1,250 by 625 km.
TILE_LENGTH = 2


def is_indexable(geohash_column: str) -> Column:
    """Check whether the geohash is long enough to index a hotel."""
    return F.length(geohash_column) >= MIN_HOTEL_GEOHASH_LENGTH


def enclosing_cells(geohash_column: str) -> Column:
    """Return the cells that contain a hotel: its full geohash and its 4- and 3-character prefixes."""
    prefixes = F.array(
        geohash_column,
        F.substring(geohash_column, 1, 4),
        F.substring(geohash_column, 1, 3),
    )
    return F.when(is_indexable(geohash_column), F.array_distinct(prefixes))


def geohash_prefixes(
    geohash_column: str, lengths: Sequence[int] = PRECISION_LEVELS
) -> Column:
    """Return an array of the geohash prefixes of the given lengths."""
    return F.array(*(F.substring(geohash_column, 1, length) for length in lengths))


def with_region(df: DataFrame, geohash_column: str) -> DataFrame:
    """Add ``region``, the geohash prefix at the coarsest precision level. Matches never cross regions."""
    return df.withColumn(
        "region", F.substring(geohash_column, 1, min(PRECISION_LEVELS))
    )


def collect_regions(df: DataFrame) -> list[str]:
    """Collect the distinct ``region`` values that are valid geohashes; there are at most 32,768."""
    return [
        row.region
        for row in df.select("region")
        .filter(geohash.is_valid_geohash("region"))
        .distinct()
        .collect()
    ]


def filter_by_regions(df: DataFrame, regions: list[str]) -> DataFrame:
    """Filter to ``regions`` from :func:`collect_regions`, using a predicate that is pushed down to the scan."""
    return df.filter(
        f"region IN ({', '.join(map(repr, regions))})" if regions else "false"
    )


def expand_prefixes(hotels: DataFrame) -> DataFrame:
    """Return one index entry per hotel and enclosing ``cell``."""
    return hotels.select(F.explode(enclosing_cells("hotel_geohash")).alias("cell"), "*")


def count_by_cell(entries: DataFrame) -> DataFrame:
    """Return the ``hotel_count`` of each occupied cell."""
    return entries.groupBy("cell").agg(F.count("*").alias("hotel_count"))


def hotel_id_list() -> Column:
    """Return an aggregate expression for ``hotel_ids``, the sorted ids as a comma-separated string."""
    return F.array_join(
        F.sort_array(F.collect_list("hotel_id")).cast("array<string>"), ","
    ).alias("hotel_ids")


def group_by_cell(entries: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate each cell's hotels into ``hotel_count`` and ``hotel_ids``.

    Row size grows with the hotel count, so use this only for outputs that need the list. Matching does not use it.
    """
    return entries.groupBy("cell").agg(
        F.count("*").alias("hotel_count"), hotel_id_list(), *aggregates
    )


def build_occupancy_index(hotels: DataFrame) -> DataFrame:
    """Build an index of the cells that contain hotels. Its size is bounded regardless of the hotel count.

    There is one row per 3-character ``region``. It maps each fourth digit in use to a bitmask of
    the fifth digits in use. Even with a hotel in every cell on Earth, the index has 32,768 rows of 33
    entries, about 15 MB, so it can always be broadcast.
    """
    fifth_digit = geohash.digit_at("hotel_geohash", 5)
    has_fifth_digit = (F.length("hotel_geohash") == 5) & (fifth_digit >= 0)
    fifth_digit_mask = F.when(
        has_fifth_digit, F.call_function("shiftleft", F.lit(1), fifth_digit)
    ).otherwise(0)
    return (
        hotels.filter(is_indexable("hotel_geohash"))
        .withColumn("region", F.substring("hotel_geohash", 1, 3))
        .filter(geohash.is_valid_geohash("region"))
        .groupBy("region", geohash.digit_at("hotel_geohash", 4).alias("fourth"))
        .agg(F.bit_or(fifth_digit_mask).alias("fifths"))
        .groupBy("region")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("fourth", "fifths"))).alias(
                "occupied"
            )
        )
    )


def resolve_cells(
    readings: DataFrame, occupancy: DataFrame, keep_misses: bool = False
) -> DataFrame:
    """Add each reading's finest occupied ``cell`` and its length, ``precision``; null if unmatched and ``keep_misses``."""
    in_region = F.substring("geohash", 1, 3) == F.col("region")
    precision = (
        F.when(F.isnull("fifths"), 3)
        .when(F.getbit("fifths", geohash.digit_at("geohash", 5)) == 0, 4)
        .otherwise(5)
    )
    return (
        readings.join(
            F.broadcast(occupancy), in_region, "left" if keep_misses else "inner"
        )
        .withColumn(
            "fifths", F.try_element_at("occupied", geohash.digit_at("geohash", 4))
        )
        .withColumn(
            "precision",
            F.when(F.isnotnull("region"), precision) if keep_misses else precision,
        )
        .selectExpr(*readings.columns, "precision", "left(geohash, precision) AS cell")
    )


def get_matched_readings(readings: DataFrame, hotels: DataFrame) -> DataFrame:
    """Return one row per reading that matches any hotel, with its ``cell`` and ``precision``."""
    return resolve_cells(readings, build_occupancy_index(hotels))


def explode_matches(
    resolved: DataFrame, entries: Lookup, in_blocks: bool = False
) -> DataFrame:
    """Return one row per resolved reading and hotel in its cell."""
    return entries.attach(resolved, ["cell"], fans_out=True, in_blocks=in_blocks)


@dataclass(frozen=True)
class HotelIndex:
    """A geohash index of hotels for matching batch or streaming readings."""

    entries: Lookup
    occupancy: DataFrame
    by_tile: Table | None = None

    @classmethod
    def of(cls, hotels: DataFrame) -> HotelIndex:
        """Build an index from rows with a ``hotel_geohash``. All their columns appear in the matches."""
        return cls(Lookup(expand_prefixes(hotels)), build_occupancy_index(hotels))

    def for_streaming(self) -> HotelIndex:
        """Prepare the index for streaming. A large index is partitioned by tile to avoid a full scan per batch."""
        occupancy = materialize(self.occupancy)
        spark = self.occupancy.sparkSession
        if self.entries.is_small:
            return HotelIndex(self.entries, occupancy)
        by_tile = Table(spark, new_folder(spark), partition_by="tile", sort_by=["cell"])
        return HotelIndex(self.entries, occupancy, by_tile)

    def _read_tiles(self, tiles: set[str]) -> DataFrame:
        """Read the entries of the given tiles. The table is written on first use, so runs without records skip the write."""
        if not self.by_tile.exists():
            matchable_entries = with_region(
                self.entries.rows.filter(
                    geohash.is_valid_geohash("cell", longest=max(PRECISION_LEVELS))
                ),
                "cell",
            )
            self.by_tile.replace(
                matchable_entries.withColumn(
                    "tile", F.substring("cell", 1, TILE_LENGTH)
                )
            )
        return self.by_tile.read(tiles)

    def entries_for(self, resolved: DataFrame) -> Lookup:
        """Return the entries needed for a batch's ``cell`` values. Once pruned, a large index can often be broadcast."""
        if self.entries.is_small:
            return self.entries
        batch_cells = Lookup.stored(resolved.select("cell").distinct())
        entries = self.entries.rows
        if self.by_tile is not None:
            regions = collect_regions(with_region(batch_cells.rows, "cell"))
            tile_entries = self._read_tiles(
                {region[:TILE_LENGTH] for region in regions}
            )
            entries = filter_by_regions(tile_entries, regions).select(entries.columns)
        return Lookup.stored(batch_cells.attach(entries, ["cell"]))

    def with_entries(self, cell_aggregates: DataFrame) -> tuple[DataFrame, Lookup]:
        """Return the aggregates and their index entries. A large index reads the aggregates twice, so it materializes them."""
        cell_aggregates = (
            cell_aggregates if self.entries.is_small else materialize(cell_aggregates)
        )
        return cell_aggregates, self.entries_for(cell_aggregates)

    def narrowed_to(self, readings: DataFrame) -> HotelIndex:
        """Prune a large index to the entries needed for a batch of readings."""
        return (
            self
            if self.entries.is_small
            else HotelIndex(self.entries_for(self.resolve(readings)), self.occupancy)
        )

    def resolve(self, readings: DataFrame, keep_misses: bool = False) -> DataFrame:
        """Return one row per matched reading, with its ``cell`` and ``precision``."""
        return resolve_cells(readings, self.occupancy, keep_misses)

    def match(self, readings: DataFrame, in_blocks: bool = False) -> DataFrame:
        """Return one row per reading and matched hotel.

        Set ``in_blocks`` for matches that become forecast records. A large index then joins a cell's hotels
        to all its readings one small block at a time, so the records compress better wherever they are stored.
        """
        return explode_matches(self.resolve(readings), self.entries, in_blocks)

    def with_hotel_count(self, df: DataFrame) -> DataFrame:
        """Add the ``hotel_count`` of each row's ``cell``, or 0 if the cell is null."""
        return self._cell_sizes.attach(df, ["cell"], "left").fillna({"hotel_count": 0})

    @cached_property
    def _cell_sizes(self) -> Lookup:
        return Lookup(count_by_cell(self.entries.rows))
