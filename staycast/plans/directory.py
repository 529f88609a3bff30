"""Jobs that keep the hotel directory, its index and its matches in sync with the change log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staycast.functions import dates
from staycast.operators.changes import (
    apply_changes,
    snapshot_to_changes,
    last_changes,
    get_latest_records,
    get_active_hotels,
    versions,
)
from staycast.operators.joins import Lookup
from staycast.operators.matching import (
    HotelIndex,
    count_by_cell,
    expand_prefixes,
    filter_by_regions,
    collect_regions,
    with_region,
)
from staycast.operators.temporal import (
    MIN_TIME,
    MAX_TIME,
    match_as_of,
    occupied_periods,
)
from staycast.plans.archive import store_matches
from staycast.sources.archive import (
    dated_readings,
    read_hotel_directory,
    located_readings,
)
from staycast.sources.inputs import read_table
from staycast.sources.ledger import Ledger
from staycast.sources.scratch import materialize, output_folder
from staycast.sources.table import Table


def _read_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the directory snapshot and all subsequent changes as a single change log."""
    return snapshot_to_changes(read_table(spark, data_dir, "hotels")).unionByName(
        read_table(spark, data_dir, "hotel_changes")
    )


def directory_ledger(spark: SparkSession, out_dir: str) -> Ledger:
    """Return the ledger of each hotel's latest change. Merges are idempotent and independent of order and batching."""
    return Ledger(
        spark, f"{out_dir}/hotel_directory", last_changes, sort_by=["hotel_id"]
    )


def merge_hotel_changes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Persist the directory, merge inserts, updates and deletes into it, and return the active hotels."""
    ledger = directory_ledger(spark, output_folder(spark, out_dir))
    if not ledger.table.exists():
        ledger.add(
            snapshot_to_changes(read_table(spark, data_dir, "hotels")), folded=True
        )
    ledger.add(read_table(spark, data_dir, "hotel_changes"))
    return get_active_hotels(ledger.read())


def hotel_version_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write every version of each hotel with its validity period (SCD Type 2)."""
    table = Table(spark, f"{output_folder(spark, out_dir)}/hotel_versions")
    table.replace(versions(_read_change_log(spark, data_dir), F.col("changed_at")))
    return table.read()


def compute_index_diff(entries: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the index entries that the changes add, remove or update, with their ``action`` and new values."""
    join_keys = ["cell", "hotel_id"]
    value_struct = F.struct(
        *(name for name in entries.columns if name not in join_keys)
    )
    latest_changes = last_changes(changes).withColumnRenamed("geohash", "hotel_geohash")
    old_entries = entries.join(latest_changes, "hotel_id", "left_semi").select(
        *join_keys, value_struct.alias("old")
    )
    new_entries = expand_prefixes(latest_changes.filter("NOT deleted")).select(
        *join_keys, value_struct.alias("new")
    )
    action = (
        F.when(F.isnull("old"), "add")
        .when(F.isnull("new"), "remove")
        .otherwise("update")
    )
    return (
        old_entries.join(new_entries, join_keys, "full")
        .filter("NOT old <=> new")
        .select(*join_keys, action.alias("action"), "new.*")
    )


def index_ledger(spark: SparkSession, out_dir: str) -> Ledger:
    """Return the directory index ledger, which keeps the latest ``action`` per entry; see :func:`current_entries`."""
    return Ledger(
        spark,
        f"{out_dir}/directory_index",
        lambda df: get_latest_records(df, ["cell", "hotel_id"], ["revision"]),
    )


def current_entries(index: Ledger) -> DataFrame:
    """Return the entries of an :func:`index_ledger` that have not been removed."""
    return index.read().filter("action <> 'remove'").drop("action", "revision")


def refresh_hotel_index(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally update the persisted directory index and return the entries that changed.

    The index is built first if it does not exist. Only changed entries are written.
    """
    index = index_ledger(spark, output_folder(spark, out_dir))

    def append_revision(entries: DataFrame) -> None:
        index.add(entries.withColumn("revision", F.lit(index.revision())), folded=True)

    if not index.table.exists():
        append_revision(
            expand_prefixes(read_hotel_directory(spark, data_dir)).withColumn(
                "action", F.lit("add")
            )
        )
    index_diff = materialize(
        compute_index_diff(
            current_entries(index), read_table(spark, data_dir, "hotel_changes")
        )
    )
    append_revision(index_diff)
    diff_with_counts = Lookup.stored(count_by_cell(current_entries(index))).attach(
        index_diff, ["cell"], "left"
    )
    return diff_with_counts.selectExpr(
        "cell", "hotel_id", "action", "coalesce(hotel_count, 0) AS hotels_after"
    )


def compute_match_diff(
    geohashes: DataFrame, old_index: HotelIndex, new_index: HotelIndex
) -> DataFrame:
    """Return the (``geohash``, ``hotel_id``) pairs whose match differs between two indexes, with their ``action``."""
    old_matches = old_index.match(geohashes).selectExpr(
        "geohash", "hotel_id", "precision AS precision_before"
    )
    new_matches = new_index.match(geohashes).selectExpr(
        "geohash", "hotel_id", "precision AS precision_after"
    )
    action = F.when(F.isnull("precision_before"), "add").when(
        F.isnull("precision_after"), "retract"
    )
    return (
        old_matches.join(new_matches, ["geohash", "hotel_id"], "full")
        .filter("NOT precision_before <=> precision_after")
        .withColumn("action", action.otherwise("regrade"))
    )


def apply_match_corrections(
    matches_table: Table, readings: DataFrame, match_diff: Lookup
) -> None:
    """Delete changed matches and insert those that are now valid, overwriting only the affected tile partitions."""
    affected_tiles = matches_table.partitions_of(_with_tile(match_diff.rows))
    existing_matches = matches_table.read(affected_tiles)
    unchanged_matches = match_diff.attach(
        existing_matches, ["geohash", "hotel_id"], "left"
    ).filter(F.isnull("action"))
    recomputed_matches = match_diff.attach(readings, ["geohash"]).withColumnRenamed(
        "precision_after", "precision"
    )
    upserts = matches_table.cluster(
        recomputed_matches.filter(F.isnotnull("precision")).select(
            existing_matches.columns
        )
    )
    matches_table.replace(
        unchanged_matches.select(existing_matches.columns).union(upserts),
        affected_tiles,
        clustered=match_diff.is_small,
    )


def _with_tile(df: DataFrame) -> DataFrame:
    return df.withColumn("tile", F.substring("geohash", 1, 1))


def forecast_corrections(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply hotel changes to the ``matches`` table and return the matches added, retracted or changed in precision.

    The ``matched_hotels`` table stores the directory snapshot that the matches reflect; the first run starts
    from the original directory. Readings with the same geohash have the same matches, so snapshots are
    compared per distinct geohash, and only in the regions where they differ.
    """
    hotels = read_table(spark, data_dir, "hotels")
    changes = read_table(spark, data_dir, "hotel_changes")
    readings = _with_tile(
        located_readings(spark, data_dir).select("reading_id", "geohash")
    )
    out_dir = output_folder(spark, out_dir)
    matches_table = Table(
        spark, f"{out_dir}/matches", partition_by="tile", split_by="reading_id"
    )
    snapshot_table = Table(spark, f"{out_dir}/matched_hotels")

    hotel_columns = ["hotel_id", "geohash AS hotel_geohash"]
    old_snapshot = (
        snapshot_table.read()
        if snapshot_table.exists()
        else hotels.selectExpr(*hotel_columns)
    )
    if not matches_table.exists():
        match_columns = ["reading_id", "geohash", "hotel_id", "precision", "tile"]
        store_matches(
            matches_table, readings, HotelIndex.of(old_snapshot), match_columns
        )

    new_snapshot = materialize(
        apply_changes(hotels, changes).selectExpr(*hotel_columns)
    )
    symmetric_diff = (
        old_snapshot.union(new_snapshot)
        .groupBy("hotel_id", "hotel_geohash")
        .count()
        .filter("count = 1")
    )
    changed_regions = collect_regions(with_region(symmetric_diff, "hotel_geohash"))

    def filter_to_changed_regions(df: DataFrame, geohash_column: str) -> DataFrame:
        return filter_by_regions(with_region(df, geohash_column), changed_regions).drop(
            "region"
        )

    readings = filter_to_changed_regions(readings, "geohash")
    indexes = (
        HotelIndex.of(filter_to_changed_regions(snapshot, "hotel_geohash"))
        for snapshot in (old_snapshot, new_snapshot)
    )
    match_diff = Lookup.stored(
        compute_match_diff(readings.select("geohash").distinct(), *indexes)
    )
    apply_match_corrections(matches_table, readings, match_diff)
    snapshot_table.replace(new_snapshot)
    corrections = match_diff.attach(readings, ["geohash"])
    return corrections.select(
        "reading_id", "hotel_id", "action", "precision_before", "precision_after"
    )


def match_as_of_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each archived reading to the hotel versions valid at the end of its day (point-in-time join)."""
    change_log = _read_change_log(spark, data_dir).select(
        "change_id", "hotel_id", "changed_at", "deleted", "geohash"
    )
    hotel_versions = versions(
        change_log, F.unix_date(dates.to_utc_date("changed_at"))
    ).selectExpr(
        "hotel_id",
        "geohash AS hotel_geohash",
        f"coalesce(valid_from, {MIN_TIME}) AS since",
        f"coalesce(valid_to, {MAX_TIME}) AS until",
    )
    entries = expand_prefixes(materialize(hotel_versions))
    readings = dated_readings(spark, data_dir).select(
        "reading_id", "geohash", "weather_date"
    )
    matches = match_as_of(
        readings, F.unix_date("weather_date"), entries, occupied_periods(entries)
    )
    return matches.select(
        "reading_id", "hotel_id", "weather_date", "hotel_geohash", "precision"
    )
