"""Match the weather stream against a hotel feed that is consumed as a second stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from staycast.operators.decoding import (
    decode_hotels,
    decode_weather,
    deduplicate_hotels,
    drop_invalid,
)
from staycast.operators.matching import (
    expand_prefixes,
    filter_by_regions,
    collect_regions,
    with_region,
)
from staycast.operators.temporal import MAX_TIME, match_as_of
from staycast.sources.inputs import ensure_min_parallelism, stream_table
from staycast.sources.ledger import Ledger
from staycast.sources.scratch import materialize, output_folder
from staycast.sources.table import LoadId
from staycast.streaming.batches import Progress

_MATCH_COLUMNS = ["record_id", "hotel_id", "hotel_geohash", "known_at", "precision"]


def match_known_hotels(readings: DataFrame, hotels: DataFrame) -> DataFrame:
    """Match each reading against the hotels whose ``known_at`` is at or before its ``sent_at``."""
    entries = expand_prefixes(
        hotels.select("hotel_id", "hotel_geohash", "known_at")
    ).withColumns({"since": F.unix_micros("known_at"), "until": F.lit(MAX_TIME)})
    occupied_cells = entries.groupBy("cell", "until").agg(F.min("since").alias("since"))
    return match_as_of(readings, F.unix_micros("sent_at"), entries, occupied_cells)


class LiveMatches:
    """Maintains the matches between each weather record and the hotels known when it was sent.

    Either stream may lag the other by any amount. A late-arriving hotel can both add matches and
    supersede existing ones, so the affected stored readings are rematched. Each micro-batch reads only
    its own regions and is append-only. Every step is idempotent, so a failed batch can be retried.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._hotels = Ledger(
            spark, f"{path}/hotels", _deduplicate_hotels, sort_by=["region"]
        )
        self._readings = Ledger(
            spark, f"{path}/readings", lambda df: df, sort_by=["region", "sent_at"]
        )
        self._matches = Ledger(spark, f"{path}/matches", _filter_latest_revisions)

    def start(
        self, weather_records: DataFrame, hotel_records: DataFrame, progress: Progress
    ) -> StreamingQuery:
        """Start a single query that consumes both streams with a shared checkpoint."""
        weather = weather_records.withColumn("is_hotel", F.lit(False))
        hotels = hotel_records.withColumn("is_hotel", F.lit(True))
        return progress.start_batches(weather.unionByName(hotels), self._apply)

    def read(self) -> DataFrame:
        """Return the current matches."""
        return self._matches.read().select(_MATCH_COLUMNS)

    def _apply(self, batch_df: DataFrame, load_id: LoadId) -> None:
        weather = drop_invalid(
            decode_weather(ensure_min_parallelism(batch_df.filter("NOT is_hotel")))
        )
        readings_to_match = materialize(
            with_region(weather.select("record_id", "geohash", "sent_at"), "geohash")
        )
        self._readings.add(readings_to_match, load_id)
        incoming_hotels = deduplicate_hotels(
            decode_hotels(batch_df.filter("is_hotel"))
        ).drop("copies")
        hotels = hotel_updates = materialize(
            with_region(incoming_hotels, "hotel_geohash")
        )
        if self._hotels.table.exists():
            hotel_updates = materialize(self._new_or_earlier(hotel_updates))
            readings_to_match = materialize(
                readings_to_match.unionByName(
                    self._concerned_by(hotel_updates)
                ).distinct()
            )
            hotels = materialize(
                _deduplicate_hotels(
                    filter_by_regions(
                        self._hotels.read(), collect_regions(readings_to_match)
                    ).unionByName(hotel_updates)
                )
            )
        # Hotels are never deleted, so a previously matched reading always gets new matches to replace the old ones.
        matches = match_known_hotels(readings_to_match, hotels).select(_MATCH_COLUMNS)
        self._matches.add(
            matches.withColumn("revision", F.lit(self._matches.revision())),
            load_id,
            folded=True,
        )
        # Write the hotels last, so that a retried batch detects the same updates.
        self._hotels.add(hotel_updates, load_id, folded=True)

    def _new_or_earlier(self, incoming_hotels: DataFrame) -> DataFrame:
        stored_hotels = filter_by_regions(
            self._hotels.read(), collect_regions(incoming_hotels)
        ).selectExpr("hotel AS stored", "known_at AS since")
        return incoming_hotels.join(
            stored_hotels, F.expr("hotel = stored AND since <= known_at"), "left_anti"
        )

    def _concerned_by(self, hotels: DataFrame) -> DataFrame:
        """Return the stored readings that share a region with one of the hotels and were sent at or after its ``known_at``."""
        regions = collect_regions(hotels)
        changed_regions = (
            filter_by_regions(hotels, regions)
            .groupBy("region")
            .agg(F.min("known_at"))
            .toDF("changed", "at")
        )
        stored_readings = filter_by_regions(self._readings.read(), regions)
        return stored_readings.join(
            F.broadcast(changed_regions),
            F.expr("region = changed AND sent_at >= at"),
            "left_semi",
        )


def _deduplicate_hotels(hotels: DataFrame) -> DataFrame:
    return hotels.groupBy("region", "hotel", "hotel_id", "hotel_geohash").agg(
        F.min("known_at").alias("known_at")
    )


def _filter_latest_revisions(matches: DataFrame) -> DataFrame:
    latest_revisions = matches.groupBy("record_id").agg(
        F.max("revision").alias("revision")
    )
    return matches.join(latest_revisions, ["record_id", "revision"], "left_semi")


def stream_live_hotel_matches(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Consume the hotel feed as a second stream, so that new hotels are matched to weather without a restart."""
    out_dir = f"{output_folder(spark, out_dir)}/live_matches"
    live_matches = LiveMatches(spark, out_dir)
    weather, hotels = (
        stream_table(spark, data_dir, name)
        for name in ("weather_records", "hotel_records")
    )
    live_matches.start(
        weather, hotels, Progress(f"{out_dir}/progress", interval)
    ).awaitTermination()
    return live_matches.read()
