"""Point-in-time geohash matching against hotels with validity intervals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staycast.operators.joins import Lookup
from staycast.operators.matching import PRECISION_LEVELS, geohash_prefixes

# Times are integers in any unit; these sentinels mark intervals with no start or no end.
MIN_TIME = -(2**62)
MAX_TIME = 2**62


def occupied_periods(entries: DataFrame) -> DataFrame:
    """Return the intervals ``[since, until)`` in which each cell has at least one hotel.

    Openings and closures are summed per time first, so a cell's window holds one row per distinct
    time regardless of its hotel count. Use it with a coarse time granularity, such as days.
    """
    deltas = entries.selectExpr("cell", "stack(2, since, 1, until, -1) AS (time, move)")
    time_window = Window.partitionBy("cell").orderBy("time")
    return (
        deltas.groupBy("cell", "time")
        .agg(F.sum("move").alias("move"))
        .withColumn("hotels", F.sum("move").over(time_window))
        .filter("(hotels > 0) <> (hotels - move > 0)")
        .withColumn("until", F.lead("time").over(time_window))
        .filter("hotels > 0")
        .selectExpr("cell", "time AS since", "until")
    )


def match_as_of(
    readings: DataFrame,
    event_time: Column,
    entries: DataFrame,
    occupied_intervals: DataFrame,
) -> DataFrame:
    """Return one row per reading and matching hotel as of the reading's ``event_time``.

    ``entries`` are index entries valid during ``[since, until)``, and ``occupied_intervals`` holds
    the disjoint intervals in which their cells have hotels. The precision fallback is resolved once
    per distinct geohash, as a timeline, so the readings themselves are joined only once.
    """
    time_ranges = readings.groupBy("geohash").agg(
        F.min(event_time).alias("first_read"), F.max(event_time).alias("last_read")
    )
    match_intervals = (
        Lookup(entries)
        .attach(
            _build_cell_timelines(time_ranges, occupied_intervals),
            ["cell"],
            costly=True,
        )
        .withColumns(
            {
                "since": F.greatest("since", "finest_since"),
                "until": F.least("until", "finest_until"),
            }
        )
        .filter("since < until")
        .withColumn("precision", F.length("cell"))
        .drop("cell", "finest_since", "finest_until")
    )
    matches = Lookup.stored(match_intervals).attach(readings, ["geohash"])
    return matches.filter(
        (F.col("since") <= event_time) & (event_time < F.col("until"))
    ).drop("since", "until")


def _build_cell_timelines(
    time_ranges: DataFrame, occupied_intervals: DataFrame
) -> DataFrame:
    """Build each geohash's timeline of the finest ``cell`` with hotels, from its first to its last reading."""
    time_window = Window.partitionBy("geohash").orderBy("time")
    deltas = (
        time_ranges.withColumn("cell", F.explode(geohash_prefixes("geohash")))
        .join(occupied_intervals, "cell")
        .selectExpr(
            "*",
            "length(cell) AS level",
            "stack(2, since, 1, until, -1) AS (time, move)",
        )
    )
    is_occupied = {
        level: F.sum(F.expr(f"IF(level = {level}, move, 0)")).over(time_window) > 0
        for level in PRECISION_LEVELS
    }
    finest_cell = F.coalesce(
        *(
            F.when(is_occupied[level], F.substring("geohash", 1, level))
            for level in PRECISION_LEVELS
        )
    )
    next_change_time = F.lead("time", default=MAX_TIME).over(time_window)
    return deltas.select(
        "geohash",
        finest_cell.alias("cell"),
        F.greatest("time", "first_read").alias("finest_since"),
        F.least(next_change_time, F.col("last_read") + 1).alias("finest_until"),
    ).filter("cell IS NOT NULL AND finest_since < finest_until")
