"""Co-locate the members of each bucket in bounded-size tasks, without materializing all pairs.

An *entry* is a row that assigns a ``member`` to a ``bucket``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staycast.llm.arrays import concat_ranges, run_start_indices
from staycast.operators.joins import Lookup
from staycast.session import shuffle_partitions

_PAIRS_PER_BATCH = 1 << 14


def has_multiple_values(col_name: str) -> Column:
    """Check whether a group has more than one distinct value. Unlike a distinct count, this aggregates map-side."""
    return F.min(F.xxhash64(col_name)) != F.max(F.xxhash64(col_name))


def into_tiles(entries_df: DataFrame, block_weight: int) -> DataFrame:
    """Add a ``tile`` key so that any two members of a bucket with different ``party`` values share a tile.

    A bucket whose total ``weight`` is at most ``block_weight`` becomes a single tile. Larger buckets are
    hash-partitioned into blocks, with one tile per pair of blocks. Blocks of the largest ``party`` are
    not paired with each other, so the cost stays linear when one ``party`` holds all but a few members.
    """
    skewed_buckets_df = (
        entries_df.groupBy("bucket", "party")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("bucket")
        .agg(
            F.sum("weight").alias("total"),
            F.max(F.struct("weight", "party")).alias("largest"),
        )
        .filter(F.col("total") > block_weight)
        .selectExpr(
            "bucket",
            "largest.party AS largest",
            f"greatest(ceil((total - largest.weight) / {block_weight}), 1) AS mixed",
            f"ceil(largest.weight / {block_weight}) AS uniform",
        )
    )
    block_sql = """CASE WHEN largest IS NULL THEN 0
                    WHEN party = largest THEN mixed + pmod(xxhash64(member), uniform)
                    ELSE pmod(xxhash64(member), mixed) END"""
    fanout_sql = "CASE WHEN largest IS NULL THEN 1 WHEN party = largest THEN mixed ELSE mixed + uniform END"
    return (
        Lookup.stored(skewed_buckets_df)
        .attach(entries_df, ["bucket"], "left")
        .selectExpr(
            *entries_df.columns,
            f"{block_sql} AS block",
            f"explode(sequence(0L, {fanout_sql} - 1)) AS other_block",
        )
        .withColumn(
            "tile",
            F.expr(
                "xxhash64(bucket, least(block, other_block), greatest(block, other_block))"
            ),
        )
    )


def map_tiles(
    df: DataFrame,
    sort_cols: list[str],
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to batches of complete tiles, each sorted by ``sort_cols``. Small tiles are batched together."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return map(func, _rebatch_by_tile(batches))

    partitioned_df = df.repartition(shuffle_partitions(df.sparkSession), "tile")
    return partitioned_df.sortWithinPartitions("tile", *sort_cols).mapInArrow(
        process_partition, schema
    )


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        tile_ids = batch["tile"].to_numpy()
        if buffer[0]["tile"][0].as_py() != tile_ids[-1]:
            last_tile_start = np.searchsorted(tile_ids, tile_ids[-1])
            yield pa.concat_batches([*buffer[:-1], batch.slice(0, last_tile_start)])
            buffer = [batch.slice(last_tile_start)]
    if buffer:
        yield pa.concat_batches(buffer)


def iter_candidate_pairs(
    batch: pa.RecordBatch, active_mask: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of row index pairs, pairing each row in order with rows of earlier ``party`` groups in its tile.

    Rows with the same ``party`` must be contiguous. The caller can stop generating candidates for a row
    by setting its ``active_mask`` entry to False.
    """
    tile, block, other_block = (
        batch[name].to_numpy() for name in ("tile", "block", "other_block")
    )
    tile_starts = run_start_indices(tile)
    num_candidates = (
        run_start_indices(tile, batch["party"].dictionary_encode().indices.to_numpy())
        - tile_starts
    )
    active_rows, offset = np.arange(len(tile)), 0
    while len(
        active_rows := active_rows[
            active_mask[active_rows] & (num_candidates[active_rows] > offset)
        ]
    ):
        step = max(1, _PAIRS_PER_BATCH // len(active_rows))
        counts = np.minimum(num_candidates[active_rows] - offset, step)
        rows = np.repeat(active_rows, counts)
        candidates = concat_ranges(tile_starts[active_rows] + offset, counts)
        blocks_match = other_block[rows] == block[candidates]
        yield rows[blocks_match], candidates[blocks_match]
        offset += step
