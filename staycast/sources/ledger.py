"""Merge-on-read result tables whose write cost is proportional to the size of the change."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staycast.sources.table import LoadId, Table

# Compact a size tier into one segment once it has this many segments.
SEGMENTS_PER_TIER = 8


class Ledger:
    """A merge-on-read table. ``merge_fn`` must be associative and commutative, e.g. a sum or latest-per-key.

    Each change is merged on its own and written as a new segment, and segments are merged on read.
    Compaction is size-tiered, so a row is rewritten once each time its segment grows eightfold.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        merge_fn: Callable[[DataFrame], DataFrame],
        sort_by: Sequence[str] = (),
    ):
        self.table = Table(spark, path, partition_by="segment", sort_by=sort_by)
        self._fold = merge_fn

    def revision(self) -> int:
        """Return a number that increases with each change, for merge functions that keep the latest rows."""
        return self.table.version() + 1

    def read(self) -> DataFrame:
        """Return the current rows, merged across segments."""
        df = self.table.read().drop("segment")
        return self._fold(df) if len(self.table.partition_sizes()) > 1 else df

    def add(
        self, df: DataFrame, load: LoadId | None = None, folded: bool = False
    ) -> None:
        """Append a change, unless ``load`` was already applied. Set ``folded`` if ``df`` is already merged."""
        self._store(df if folded else self._fold(df), [], load)
        tiers = defaultdict(list)
        for segment, size in self.table.partition_sizes().items():
            tiers[int(math.log(size, SEGMENTS_PER_TIER))].append(segment)
        for segments in tiers.values():
            if len(segments) >= SEGMENTS_PER_TIER:
                self._store(
                    self._fold(self.table.read(segments).drop("segment")), segments
                )

    def _store(
        self, df: DataFrame, replaced_segments: list[str], load: LoadId | None = None
    ) -> None:
        segment = self.revision()
        self.table.replace(
            df.withColumn("segment", F.lit(segment)),
            [segment, *replaced_segments],
            load,
            clustered=True,
        )
