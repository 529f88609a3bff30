"""Intermediate results, stored in the cluster's checkpoint directory so they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar, copy_context

from pyspark.sql import DataFrame, SparkSession

from staycast.sources.files import TemporaryFolder

_scoped_folders: ContextVar[list[TemporaryFolder] | None] = ContextVar(
    "scoped_folders", default=None
)


def _root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="staycast-"))
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession) -> str:
    """Create an empty shared directory that is deleted when the application or the enclosing :func:`scope` exits."""
    folder = TemporaryFolder(spark, _root(spark))
    tracked_folders = _scoped_folders.get()
    if tracked_folders is not None:
        tracked_folders.append(folder)
    return str(folder)


def output_folder(spark: SparkSession, out_dir: str | None) -> str:
    """Return a job's output directory: ``out_dir`` if given, otherwise a new scratch directory."""
    return new_folder(spark) if out_dir is None else str(out_dir)


def materialize(
    rows: DataFrame, spark: SparkSession | None = None, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``rows`` to scratch Parquet and read them back, using ``spark`` or else their own session.

    This truncates the lineage, gives the planner accurate size statistics and enables column pruning.
    ``partition_by`` takes low-cardinality columns and enables partition pruning on them.
    """
    spark = spark or rows.sparkSession
    path = f"{new_folder(spark)}/rows"
    (rows.write.partitionBy(*partition_by) if partition_by else rows.write).parquet(
        path
    )
    materialized = spark.read.schema(rows.schema).parquet(path)
    return materialized.select(rows.columns) if partition_by else materialized


@contextmanager
def scope() -> Iterator[None]:
    """Delete the block's scratch directories on exit, so long-running streams do not accumulate them."""
    folders: list[TemporaryFolder] = []
    token = _scoped_folders.set(folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in folders:
            folder.discard()


@contextmanager
def workspace() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Open a :func:`scope` and yield a :func:`materialize` function whose results outlive that scope."""
    outer_context = copy_context()
    with scope():
        yield lambda rows: outer_context.run(materialize, rows)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the block, and unpersist them on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
