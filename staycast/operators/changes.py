"""Change data capture (CDC) for the hotel directory, with support for out-of-order changes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staycast.operators.ordered import with_cumulative_weights
from staycast.sources.inputs import HOTEL_ATTRIBUTES


def get_latest_records(
    df: DataFrame, keys: list[str], order_by: list[str], *aggregates: Column
) -> DataFrame:
    """Return the row with the greatest ``order_by`` for each key (nulls sort lowest), plus any ``aggregates``.

    Map-side partial aggregation keeps this efficient for skewed keys.
    """
    value_columns = [name for name in df.columns if name not in keys]
    latest = df.groupBy(*keys).agg(
        F.max_by(F.struct(*value_columns), F.struct(*order_by)).alias("_row"),
        *aggregates,
    )
    agg_columns = latest.columns[len(keys) + 1 :]
    return latest.select(
        *keys,
        *(f"_row.{name}" for name in value_columns if name not in agg_columns),
        *agg_columns,
    )


def snapshot_to_changes(hotels: DataFrame) -> DataFrame:
    """Convert a directory snapshot to change records that sort before all other changes."""
    return hotels.selectExpr(
        "BIGINT(NULL) AS change_id",
        "hotel_id",
        "TIMESTAMP(NULL) AS changed_at",
        "false AS deleted",
        *HOTEL_ATTRIBUTES,
    )


def last_changes(changes: DataFrame) -> DataFrame:
    """Return each hotel's latest change. Deletes are kept as tombstones so an older change cannot restore a hotel."""
    return get_latest_records(changes, ["hotel_id"], ["changed_at", "change_id"])


def get_active_hotels(latest_changes: DataFrame) -> DataFrame:
    """Return the hotels whose latest change is not a delete."""
    return latest_changes.filter("NOT deleted").select(
        "hotel_id", *HOTEL_ATTRIBUTES, "changed_at"
    )


def apply_changes(hotels: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply all upserts and deletes to the snapshot and return the resulting directory."""
    return get_active_hotels(
        last_changes(snapshot_to_changes(hotels).unionByName(changes))
    )


def versions(changes: DataFrame, effective_from: Column) -> DataFrame:
    """Build numbered SCD Type 2 versions of each hotel, with ``valid_from`` (inclusive) and ``valid_to`` (exclusive).

    ``effective_from`` is when a change takes effect. If several changes share that time, the latest
    is kept. A null ``valid_from`` means no lower bound, and a null ``valid_to`` marks the current version.
    """
    deduplicated = get_latest_records(
        changes.withColumn("valid_from", effective_from),
        ["hotel_id", "valid_from"],
        ["changed_at", "change_id"],
    )
    numbered = with_cumulative_weights(
        deduplicated.withColumn("opens", F.expr("INT(NOT deleted)")),
        ["hotel_id"],
        "valid_from",
        "opens",
    )
    return numbered.filter("NOT deleted").selectExpr(
        "hotel_id",
        "INT(running) AS version",
        "valid_from",
        "following AS valid_to",
        *(name for name in HOTEL_ATTRIBUTES if name in changes.columns),
    )
