"""Running totals and quantiles over groups that may be too large for one task."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from staycast.session import shuffle_partitions
from staycast.sources.scratch import materialize


def with_cumulative_weights(
    df: DataFrame, keys: list[str], order_col: str, weight_col: str
) -> DataFrame:
    """Compute cumulative weights per group without shuffling a whole group to one task.

    Adds ``running``, the weight up to and including the row; ``total``, the weight of its group; and
    ``following``, the group's next value of ``order_col``. Keys must not be null, and ``order_col``
    must be unique within a group.

    Range partitioning splits the sorted rows evenly, regardless of group boundaries. Windows run
    within each partition, and a second window over the partition totals supplies their offsets.
    """
    helper_columns = {"_chunk": F.spark_partition_id(), "_everything": F.lit(0)}
    partitioned = materialize(
        df.repartitionByRange(*keys, order_col).withColumns(helper_columns)
    )
    keys = keys or ["_everything"]
    offset_window = Window.partitionBy(*keys).orderBy("_chunk")
    offsets = (
        partitioned.groupBy(*keys, "_chunk")
        .agg(F.sum(weight_col).alias("_weight"), F.min(order_col).alias("_first"))
        .select(
            *keys,
            "_chunk",
            (F.sum("_weight").over(offset_window) - F.col("_weight")).alias("_before"),
            F.lead("_first").over(offset_window).alias("_next_first"),
            F.sum("_weight").over(Window.partitionBy(*keys)).alias("total"),
        )
    )
    local_window = Window.partitionBy(*keys, "_chunk").orderBy(order_col)
    running_window = local_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return partitioned.join(offsets, [*keys, "_chunk"]).select(
        *df.columns,
        (F.col("_before") + F.sum(weight_col).over(running_window)).alias("running"),
        "total",
        F.coalesce(F.lead(order_col).over(local_window), "_next_first").alias(
            "following"
        ),
    )


def _aggregate_quantiles(
    cumulative_df: DataFrame,
    keys: list[str],
    value_col: str,
    percentiles: dict[str, int],
    *aggregates: Column,
) -> DataFrame:
    quantiles = [
        F.min(
            F.when(F.expr(f"running * 100 >= total * {percentile}"), F.col(value_col))
        ).alias(name)
        for name, percentile in percentiles.items()
    ]
    return cumulative_df.groupBy(*keys).agg(
        F.max("total").alias("total"), *quantiles, *aggregates
    )


def exact_quantiles(
    df: DataFrame,
    keys: list[str],
    value_col: str,
    weight: Column,
    percentiles: dict[str, int],
    *aggregates: Column,
) -> DataFrame:
    """Compute the exact weighted quantiles and ``total`` weight of each group.

    ``percentiles`` maps output columns to percentages. Each quantile is the smallest value whose
    cumulative weight reaches that percentage of the total. Additional ``aggregates`` run over one
    row per distinct value, with its summed ``weight``.
    """
    value_weights = df.groupBy(*keys, value_col).agg(F.sum(weight).alias("weight"))
    return _aggregate_quantiles(
        with_cumulative_weights(value_weights, keys, value_col, "weight"),
        keys,
        value_col,
        percentiles,
        *aggregates,
    )


def iterative_histogram_quantiles(
    df: DataFrame,
    key: str,
    value_col: str,
    weight: Column,
    percentiles: dict[str, int],
    num_bins: int = 4096,
) -> DataFrame:
    """Like :func:`exact_quantiles`, plus the ``mean``, for a few groups too large to materialize or shuffle.

    Each pass builds a histogram of the range in which each quantile must lie, and narrows that range
    to one bin. Only histograms are shuffled. Keys must not be null and values must be finite.
    """
    df = df.select(key, F.col(value_col).alias("value"), weight.alias("weight"))
    stat_exprs = ["sum(weight) AS total", "sum(value * weight) / sum(weight) AS mean"]
    stat_exprs += ["min(value) AS low", "max(value) AS high"]
    group_stats = materialize(df.groupBy(key).agg(*map(F.expr, stat_exprs)))
    searches = [
        _QuantileSearchState(
            group[key], name, -(-group.total * percentile // 100), group.low, group.high
        )
        for group in group_stats.collect()
        for name, percentile in percentiles.items()
    ]
    while active_searches := [
        search for search in searches if search.low < search.high
    ]:
        bin_numbers = F.posexplode(
            F.array(*(search.bin_number(key, num_bins) for search in active_searches))
        )
        histograms = (
            df.select("value", "weight", bin_numbers.alias("search", "bin"))
            .filter("bin IS NOT NULL")
            .groupBy("search", "bin")
            .agg(
                F.sum("weight").alias("weight"),
                F.min("value").alias("low"),
                F.max("value").alias("high"),
            )
        )
        for search_index, histogram in groupby(
            sorted(histograms.collect()), lambda row: row.search
        ):
            active_searches[search_index].narrow(histogram)
    for name in percentiles:
        quantile_cases = (
            F.when(F.col(key) == search.group, search.low)
            for search in searches
            if search.name == name
        )
        group_stats = group_stats.withColumn(name, F.coalesce(*quantile_cases, "high"))
    return group_stats.drop("low", "high")


@dataclass
class _QuantileSearchState:
    """Search state for one quantile of a group: the value at weighted ``rank`` within ``[low, high]``."""

    group: object
    name: str
    rank: int
    low: float
    high: float

    def bin_number(self, key: str, num_bins: int) -> Column:
        in_range = (F.col(key) == self.group) & F.col("value").between(
            self.low, self.high
        )
        return F.when(
            in_range,
            F.floor((F.col("value") - self.low) / (self.high - self.low) * num_bins),
        )

    def narrow(self, histogram: Iterable[Row]) -> None:
        for row in histogram:
            self.low, self.high = row.low, row.high
            if self.rank <= row.weight:
                return
            self.rank -= row.weight


def approximate_quantiles(
    df: DataFrame,
    keys: list[str],
    value_col: str,
    weight: Column,
    percentiles: dict[str, int],
    steps: int = 250,
) -> DataFrame:
    """Like :func:`exact_quantiles`, but in one pass and with a rank error of at most ``total / steps``.

    Spark's built-in sketch does not support weights. Each group is sharded by a hash of the value, every
    shard is compressed to ``steps`` values of about equal weight, and only these summaries are merged.
    """
    shard = F.pmod(
        F.xxhash64(value_col), F.lit(shuffle_partitions(df.sparkSession))
    ).alias("_shard")
    shards = _with_running_weight(
        df.select(*keys, value_col, weight.alias("weight"), shard),
        [*keys, "_shard"],
        value_col,
    )
    # Each bucket is represented by its maximum, so a heavily weighted value ends a bucket and is preserved exactly.
    bucket = F.floor(F.expr("running - weight") / F.col("total") * steps)
    summary = shards.groupBy(*keys, "_shard", bucket).agg(
        F.max(value_col).alias(value_col), F.sum("weight").alias("weight")
    )
    return _aggregate_quantiles(
        _with_running_weight(summary, keys, value_col), keys, value_col, percentiles
    )


def _with_running_weight(df: DataFrame, keys: list[str], value_col: str) -> DataFrame:
    value_window = Window.partitionBy(*keys).orderBy(value_col)
    running_window = value_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    total_window = value_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    value_weights = df.groupBy(*keys, value_col).agg(F.sum("weight").alias("weight"))
    return value_weights.withColumns(
        {
            "running": F.sum("weight").over(running_window),
            "total": F.sum("weight").over(total_window),
        }
    )
