"""Test helpers for building input tables and comparing results."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path
from typing import NamedTuple
from unittest.mock import patch

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from staycast.expected import get_expected_sql, with_shared_views
from staycast.sources.inputs import SCHEMAS

START = datetime(2023, 8, 2, tzinfo=UTC)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def append_input_file(data_dir: Path | str, table_name: str, rows: list[dict]) -> None:
    """Append rows to an input table as a new Parquet file. Missing columns are written as null."""
    columns = [column.split() for column in SCHEMAS[table_name].lower().split(", ")]
    schema = pa.schema(
        [(column, _ARROW_TYPES[sql_type]) for column, sql_type in columns]
    )
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    staging_file = table_dir / f".{uuid.uuid4().hex}.parquet"
    pq.write_table(pa.Table.from_pylist(rows, schema), staging_file)
    staging_file.rename(table_dir / staging_file.name[1:])


def write_tables(data_dir: Path, **rows_by_table: list[dict]) -> str:
    """Write all input tables and return the data directory. Tables with no rows given are written empty."""
    for table_name in SCHEMAS:
        append_input_file(data_dir, table_name, rows_by_table.get(table_name, []))
    return str(data_dir)


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def make_record(
    record_id: int, payload: dict | str | None, key: str | None = None, hours: float = 0
) -> dict:
    value = json.dumps(payload) if isinstance(payload, dict) else payload
    return {
        "record_id": record_id,
        "key": key,
        "value": value,
        "sent_at": START + timedelta(hours=hours),
    }


def records(spark: SparkSession, *payloads: dict | str | None) -> DataFrame:
    """Build a DataFrame of raw records from the payloads, with record IDs starting at 0."""
    return spark.createDataFrame(
        [make_record(i, payload) for i, payload in enumerate(payloads)],
        SCHEMAS["weather_records"],
    )


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def _run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for table_name in SCHEMAS:
            connection.register(
                table_name, pq.read_table(f"{data_dir}/{table_name}.parquet")
            )
        return connection.sql(sql).to_arrow_table()


def query(data_dir: str, sql: str) -> pa.Table:
    """Run SQL over the input tables and the shared views."""
    return _run_sql(data_dir, with_shared_views(sql))


def expected_result(job, data_dir: str) -> pa.Table:
    return _run_sql(data_dir, get_expected_sql(job))


def assert_same_rows(actual: DataFrame, expected: pa.Table | DataFrame) -> None:
    """Assert equal columns, types and rows, ignoring row order and tolerating floating-point summation error."""
    tables = [
        result.toArrow() if isinstance(result, DataFrame) else result
        for result in (actual, expected)
    ]
    assert [(c.name, c.type) for c in tables[0].schema] == [
        (c.name, c.type) for c in tables[1].schema
    ]
    assert tables[0].num_rows == tables[1].num_rows
    columns = sorted(
        tables[0].schema, key=lambda column: pa.types.is_floating(column.type)
    )
    actual_sorted, expected_sorted = (
        table.sort_by([(column.name, "ascending") for column in columns])
        for table in tables
    )
    for column in columns:
        left, right = actual_sorted[column.name], expected_sorted[column.name]
        if pa.types.is_floating(column.type):
            assert left.is_null().equals(right.is_null()), column.name
            np.testing.assert_allclose(
                left.to_numpy(),
                right.to_numpy(),
                rtol=1e-9,
                atol=1e-9,
                err_msg=column.name,
            )
        else:
            assert left.equals(
                right
            ), f"{column.name}: {next((a, b) for a, b in zip(left, right) if a != b)}"


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


class Write(NamedTuple):
    path: str
    plan: str
    inputs: list[str]
    rows: int


@contextmanager
def recorded_writes() -> Iterator[list[Write]]:
    """Record every Parquet write inside the block, including intermediate results."""
    writes = []
    write_parquet = DataFrameWriter.parquet

    def write_and_record(writer: DataFrameWriter, path: str) -> None:
        write_parquet(writer, path)
        row_count = sum(
            pq.read_metadata(file).num_rows
            for file in Path(path.removeprefix("file:")).rglob("*.parquet")
        )
        writes.append(
            Write(path, physical_plan(writer._df), writer._df.inputFiles(), row_count)
        )

    with patch.object(DataFrameWriter, "parquet", write_and_record):
        yield writes


class StageMetrics(NamedTuple):
    tasks: int
    shuffled_in: int
    shuffled_out: int


@contextmanager
def recorded_stages(spark: SparkSession) -> Iterator[list[StageMetrics]]:
    """Record task and shuffle row counts for each stage run inside the block. The list is populated on exit."""
    stages = []
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        yield stages
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    for stage_id in {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group_id)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }:
        if tracker.getStageInfo(stage_id):
            stage = sc._jsc.sc().statusStore().lastStageAttempt(stage_id)
            stages.append(
                StageMetrics(
                    stage.numCompleteTasks(),
                    stage.shuffleReadRecords(),
                    stage.shuffleWriteRecords(),
                )
            )


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    previous = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous)
