import json
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from staycast.sources import scratch
from staycast.sources.files import SharedPath
from staycast.sources.ledger import SEGMENTS_PER_TIER, Ledger
from staycast.sources.table import LoadId, Table
from tests.support import assert_same_rows, recorded_writes, records

MONDAY = date(2023, 5, 1)
TUESDAY = date(2023, 5, 2)


def days(spark, *rows):
    return spark.createDataFrame(list(rows), "day DATE, id INT, amount INT")


def read_sorted_rows(table):
    return sorted((row.id, row.day, row.amount) for row in table.read().collect())


@pytest.fixture
def table(spark, tmp_path):
    table = Table(spark, tmp_path / "table", partition_by="day")
    table.replace(days(spark, (MONDAY, 1, 10), (TUESDAY, 2, 20), (None, 3, 30)))
    return table


def test_replace_overwrites_or_clears_only_target_partitions(spark, table):
    snapshot_df = table.read()
    table.replace(days(spark, (MONDAY, 4, 40)), [MONDAY, None])
    assert read_sorted_rows(table) == [(2, TUESDAY, 20), (4, MONDAY, 40)]
    assert snapshot_df.count() == 3
    superseded = [folder.rpartition("/")[2] for folder in table.superseded_folders()]
    assert superseded == ["day=2023-05-01", "day=__HIVE_DEFAULT_PARTITION__"]


def test_failed_write_leaves_table_unchanged(spark, table):
    original_rows = read_sorted_rows(table)
    with pytest.raises(ValueError):
        table.replace(days(spark, (TUESDAY, 4, 40)), [MONDAY])
    with pytest.raises(PySparkException):
        table.replace(
            days(spark, (MONDAY, 4, 40)).withColumn(
                "amount", F.raise_error("lost").cast("int")
            )
        )
    assert read_sorted_rows(table) == original_rows
    assert table.superseded_folders()


def test_upsert_inserts_updates_and_deletes_within_affected_partitions(spark, table):
    untouched_files = table.read([TUESDAY]).inputFiles()
    table.upsert(
        days(spark, (MONDAY, 1, 11), (MONDAY, 5, 50), (None, 3, 0)),
        ["id"],
        keep=F.col("amount") > 0,
    )
    assert read_sorted_rows(table) == [
        (1, MONDAY, 11),
        (2, TUESDAY, 20),
        (5, MONDAY, 50),
    ]
    assert table.read([TUESDAY]).inputFiles() == untouched_files


@pytest.fixture
def ledger(spark, tmp_path):
    return Ledger(
        spark,
        tmp_path,
        lambda df: df.groupBy("id").agg(F.sum("amount").alias("amount")),
    )


def test_ledger_loads_are_idempotent(spark, ledger):
    for load_id in (
        LoadId("a", 0),
        LoadId("a", 0),
        LoadId("a", 1),
        LoadId("a", 0),
        LoadId("b", 0),
    ):
        ledger.add(days(spark, (MONDAY, 1, 1)), load_id)
    assert ledger.read().collect() == [(1, 3)]


def test_small_segments_are_compacted_without_rewriting_large_ones(spark, ledger):
    ledger.add(spark.range(100_000).selectExpr("id", "1 AS amount"))
    large_segment_files = set(ledger.table.read().inputFiles())
    for _ in range(2 * SEGMENTS_PER_TIER):
        ledger.add(spark.range(1).selectExpr("id", "1 AS amount"))
        assert len(ledger.table.partition_sizes()) <= SEGMENTS_PER_TIER
    assert large_segment_files < set(ledger.table.read().inputFiles())
    assert dict(ledger.read().groupBy("amount").count().collect()) == {
        1: 99_999,
        1 + 2 * SEGMENTS_PER_TIER: 1,
    }


def test_skewed_partition_is_written_by_multiple_tasks(spark, tmp_path):
    table = Table(spark, tmp_path, partition_by="cell", split_by="id")
    table.replace(
        spark.range(400_000).selectExpr(
            "IF(id % 2 = 0, 'u', STRING(id % 10)) AS cell", "xxhash64(id) AS id"
        )
    )
    assert len(table.read(["u"]).inputFiles()) >= 3


def test_numeric_looking_partition_values_remain_strings(spark, tmp_path):
    table = Table(spark, tmp_path / "cells", partition_by="cell")
    df = spark.createDataFrame([("00", 1), ("1d", 2), ("7e", 3)], "cell STRING, id INT")
    table.replace(df)
    assert_same_rows(table.read(), df)


def test_reading_a_missing_table_fails(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Table(spark, tmp_path / "nothing").read()


def test_scratch_dirs_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    unscoped_dir = scratch.new_folder(spark)
    with scratch.scope():
        scoped_dir = scratch.new_folder(spark)
    assert unscoped_dir.startswith(
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert (
        SharedPath(spark, unscoped_dir).exists()
        and not SharedPath(spark, scoped_dir).exists()
    )


@pytest.mark.parametrize("n_partitions", [3, 40])
def test_unsorted_table_skips_sort_and_writes_one_file_per_task_and_partition(
    spark, tmp_path, n_partitions
):
    df = spark.range(400, numPartitions=1).selectExpr(
        "id", f"id % {n_partitions} AS part"
    )
    table = Table(spark, tmp_path, partition_by="part")
    with recorded_writes() as writes:
        table.replace(df, clustered=True)
    assert "Sort" not in writes[0].plan
    assert len(table.read().inputFiles()) == n_partitions
    assert_same_rows(table.read(), df)


def test_files_stay_sorted_when_task_writes_many_partitions(spark, tmp_path):
    df = spark.range(400, numPartitions=1).selectExpr(
        "xxhash64(id) AS rank", "id % 40 AS part"
    )
    Table(spark, tmp_path, partition_by="part", sort_by=["rank"]).replace(
        df, clustered=True
    )
    ranks_per_file = [
        pq.read_table(file)["rank"].to_pylist() for file in tmp_path.rglob("*.parquet")
    ]
    assert len(ranks_per_file) == 40 and all(
        ranks == sorted(ranks) for ranks in ranks_per_file
    )
