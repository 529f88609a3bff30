"""Equi-joins that handle skewed join keys on either side."""

from __future__ import annotations

import math
from functools import cached_property

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    NumericType,
    StringType,
    StructType,
    TimestampType,
)

from staycast.session import shuffle_partitions
from staycast.sources.scratch import materialize

BROADCAST_BYTES_SETTING = "spark.staycast.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 128 << 20

# Per-row and per-value overhead of a broadcast hash table, excluding the data itself.
_ROW_OVERHEAD_BYTES = 48
_VALUE_OVERHEAD_BYTES = 16

# Salt buckets hash to arbitrary tasks, so each must be smaller than a task's share for the load to balance.
_SALT_BUCKETS_PER_TASK = 8

# Output rows that a task can sort in memory, which is required when writing to many partitions.
_OUTPUT_PER_TASK = 2_500_000
_MAX_TASKS = 10_000

# Wider rows are weighted as one output row per this many bytes.
_TYPICAL_ROW_BYTES = 200

# Small enough for a block to repeat many times within the 64 kB window of even the simplest compression codec.
_BLOCK_BYTES = 4096

_FIXED_WIDTH_TYPES = (NumericType, BooleanType, DateType, TimestampType)


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum broadcast size of a lookup in bytes, or -1 if the session disables broadcast joins."""
    if spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return -1
    return int(spark.conf.get(BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)))


def _value_bytes_sql(path: str, data_type: DataType) -> str:
    if isinstance(data_type, StructType):
        return " + ".join(
            _value_bytes_sql(f"{path}.`{field.name}`", field.dataType)
            for field in data_type
        )
    if isinstance(data_type, _FIXED_WIDTH_TYPES):
        return f"{_VALUE_OVERHEAD_BYTES}"
    if isinstance(data_type, StringType | BinaryType):
        return f"{_VALUE_OVERHEAD_BYTES} + coalesce(octet_length({path}), 0)"
    # An 8-byte element of a collection takes at least 2 bytes of JSON.
    return f"{_VALUE_OVERHEAD_BYTES} + 4L * coalesce(octet_length(to_json({path})), 0)"


def _row_bytes_sql(df: DataFrame) -> str:
    values_sql = " + ".join(
        _value_bytes_sql(f"`{field.name}`", field.dataType) for field in df.schema
    )
    return f"({_ROW_OVERHEAD_BYTES}L + {values_sql})"


def _estimate_broadcast_bytes(df: DataFrame) -> Column:
    """Return an aggregate expression that estimates the memory needed to broadcast ``df``."""
    return F.expr(f"coalesce(sum({_row_bytes_sql(df)}), 0) AS bytes")


class Lookup:
    """The smaller side of a join: broadcast if its estimated size allows, salted otherwise.

    Estimating the size takes an extra scan, so use :meth:`stored` for rows that are expensive to compute.
    """

    def __init__(self, rows: DataFrame, size: int | None = None):
        """Pass ``size``, an upper bound in bytes, to skip the estimate if it is already known."""
        self.rows = rows
        if size is not None:
            self.size = size

    @classmethod
    def stored(cls, rows: DataFrame) -> Lookup:
        """Materialize the rows to scratch storage, estimating their size in the same pass."""
        observation = Observation()
        return cls(
            materialize(rows.observe(observation, _estimate_broadcast_bytes(rows))),
            observation.get["bytes"],
        )

    @cached_property
    def size(self) -> int:
        return self.rows.select(_estimate_broadcast_bytes(self.rows)).first().bytes

    @property
    def is_small(self) -> bool:
        threshold = get_broadcast_threshold(self.rows.sparkSession)
        return threshold >= 0 and self.size <= threshold

    @property
    def hinted(self) -> DataFrame:
        """The rows with a hint for the cheapest join strategy their size allows. For joins without hot keys.

        If too large to broadcast, use a shuffle hash join when each partition fits, to avoid sorting the other side.
        """
        if self.is_small:
            return F.broadcast(self.rows)
        spark = self.rows.sparkSession
        partitions_fit = self.size <= get_broadcast_threshold(
            spark
        ) * shuffle_partitions(spark)
        return self.rows.hint("shuffle_hash" if partitions_fit else "merge")

    def attach(
        self,
        facts: DataFrame,
        on: list[str],
        how: str = "inner",
        costly: bool = False,
        fans_out: bool = False,
        in_blocks: bool = False,
    ) -> DataFrame:
        """Join ``facts``, the left side, to this lookup. ``how`` is inner or left.

        Salting scans the facts twice, so set ``costly`` to materialize them first if they are expensive to compute.
        See :func:`salted_join` for ``fans_out`` and ``in_blocks``.
        """
        if self.is_small:
            return facts.join(F.broadcast(self.rows), on, how)
        if facts.isStreaming:
            # A stream's keys cannot be counted in advance; adaptive query execution handles skew per batch instead.
            return facts.join(self.rows.hint("merge"), on, how)
        return salted_join(
            materialize(facts) if costly else facts,
            self.rows,
            on,
            how,
            fans_out,
            in_blocks,
        )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: list[str],
    how: str = "inner",
    fans_out: bool = False,
    in_blocks: bool = False,
) -> DataFrame:
    """Run a shuffle join, salting every key that accounts for a significant share of one task's work.

    For each hot key, the side with more rows is distributed across salt buckets and the other is replicated
    to every bucket. Work is measured in output rows, so this also detects keys with small inputs but a large
    output, which adaptive query execution misses. Likewise, with ``fans_out`` a large join derives its task
    count from its output size, so that each task produces a bounded number of rows.
    Wider right-side rows lower that bound.

    ``in_blocks`` (inner joins only) returns the same rows, ordered so that text built from both sides compresses well.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"a salted join is inner or left, not {how}")
    if in_blocks and how != "inner":
        raise ValueError(f"a join in blocks is inner, not {how}")
    hot_keys, num_tasks = _find_hot_keys(
        left, right, on, deal_right=how == "inner", fans_out=fans_out
    )
    salted_left = _salt(
        left, hot_keys, on, dealt="_left_pieces", repeated="_right_pieces"
    )
    salted_right = _salt(
        right, hot_keys, on, dealt="_right_pieces", repeated="_left_pieces"
    )
    if num_tasks:
        salted_left, salted_right = (
            side.repartition(num_tasks, *on, "_salt")
            for side in (salted_left, salted_right)
        )
    if in_blocks:
        return _join_in_blocks(salted_left, salted_right, [*on, "_salt"]).drop("_salt")
    return salted_left.join(salted_right.hint("merge"), [*on, "_salt"], how).drop(
        "_salt"
    )


def _join_in_blocks(left: DataFrame, right: DataFrame, on: list[str]) -> DataFrame:
    """Join each key's right rows to all its left rows, one small block of right rows at a time.

    A regular join emits all right rows for each left row, so repeats fall outside the compression window.
    Blocks are built after the join's own shuffle. A task buffers one key's left rows, which salting keeps bounded.
    """
    left_columns, right_columns = (
        [name for name in side.columns if name not in on] for side in (left, right)
    )
    row_bytes = F.expr(_row_bytes_sql(right))
    cumulative_window = (
        Window.partitionBy(*on)
        .orderBy(row_bytes)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    blocks = (
        right.withColumn(
            "_block", F.ceil(F.sum(row_bytes).over(cumulative_window) / _BLOCK_BYTES)
        )
        .groupBy(*on, "_block")
        .agg(F.collect_list(F.struct(*right_columns)).alias("_rows"))
    )
    return (
        blocks.hint("merge")
        .join(left, on)
        .select(*on, *left_columns, F.inline("_rows"))
    )


def _find_hot_keys(
    left: DataFrame, right: DataFrame, on: list[str], deal_right: bool, fans_out: bool
) -> tuple[DataFrame, int]:
    """Return the hot keys (at most a few per task) with their bucket counts, and the task count (0 lets Spark decide)."""
    spark = left.sparkSession
    observation = Observation()
    weight = F.expr(
        f"greatest({_row_bytes_sql(right)} DIV {_TYPICAL_ROW_BYTES}, 1)"
        if fans_out
        else "1"
    )
    key_stats = (
        left.select(*on, F.lit(1).alias("_left"), F.lit(0).alias("_weight"))
        .union(right.select(*on, F.lit(0), weight))
        .groupBy(*on)
        .agg(
            F.sum("_left").alias("_left"),
            F.expr("count_if(_weight > 0) AS _right"),
            F.expr("sum(_weight) AS _load"),
        )
        .withColumn("_work", F.expr("greatest(_left, 1D) * greatest(_load, 1D)"))
        .observe(observation, F.sum("_work").alias("work"))
    )
    max_tasks = max(shuffle_partitions(spark), _MAX_TASKS if fans_out else 0)
    top_keys = materialize(
        key_stats.orderBy(F.desc("_work")).limit(_SALT_BUCKETS_PER_TASK * max_tasks)
    )
    total_work = observation.get["work"] or 1
    required_tasks = min(math.ceil(total_work / _OUTPUT_PER_TASK), max_tasks)
    num_tasks = (
        required_tasks
        if fans_out and required_tasks > spark.sparkContext.defaultParallelism
        else 0
    )
    num_buckets = F.ceil(
        F.col("_work")
        * (
            _SALT_BUCKETS_PER_TASK
            * max(num_tasks, shuffle_partitions(spark))
            / total_work
        )
    )
    split_left = F.expr("_left >= _right") if deal_right else F.lit(True)
    hot_keys = (
        top_keys.withColumn("_pieces", num_buckets.cast("int"))
        .filter("_pieces > 1")
        .select(
            *(F.col(name).alias(f"_hot_{name}") for name in on),
            F.when(split_left, F.col("_pieces")).alias("_left_pieces"),
            F.when(~split_left, F.col("_pieces")).alias("_right_pieces"),
        )
    )
    return F.broadcast(hot_keys), num_tasks


def _salt(
    df: DataFrame, hot_keys: DataFrame, on: list[str], dealt: str, repeated: str
) -> DataFrame:
    bucket = F.pmod(_row_hash(df), F.coalesce(dealt, F.lit(1))).cast("int")
    salts = F.sequence(bucket, bucket + F.coalesce(repeated, F.lit(1)) - 1)
    join_condition = [F.col(name).eqNullSafe(F.col(f"_hot_{name}")) for name in on]
    return df.join(hot_keys, join_condition, "left").select(
        *df.columns, F.explode(salts).alias("_salt")
    )


def _row_hash(df: DataFrame) -> Column:
    """Hash row content deterministically, so a retried task assigns each row to the same salt bucket."""
    return F.xxhash64(
        *(field.name for field in df.schema if _is_primitive_type(field.dataType))
    )


def _is_primitive_type(data_type: DataType) -> bool:
    if isinstance(data_type, StructType):
        return all(_is_primitive_type(field.dataType) for field in data_type)
    return isinstance(data_type, (*_FIXED_WIDTH_TYPES, StringType, BinaryType))
