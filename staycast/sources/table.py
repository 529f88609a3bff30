"""Result tables: plain Parquet directories with atomic commits.

Spark cannot overwrite a Parquet directory that it is reading, and a failed overwrite loses data. Each
commit therefore writes the affected partitions to a new directory, then adds a small JSON manifest
that maps each partition to its current location. Readers use the latest manifest. Nothing is ever
deleted, and a table supports only one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict, dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from staycast.sources.files import SharedPath
from staycast.sources.scratch import cached

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_WRITE_COLUMN = "write_id"


class LoadId(NamedTuple):
    """An idempotency key for a write. Each writer's numbers must be strictly increasing."""

    writer: str
    number: int

    def __str__(self) -> str:
        return f"{self.writer}-{self.number:010d}"


@dataclass
class _Manifest:
    version: int = 0
    schema: dict | None = None
    write_by_partition: dict[str, str] = field(default_factory=dict)
    last_load_by_writer: dict[str, int] = field(default_factory=dict)


class Table:
    """A versioned Parquet table, optionally partitioned by one date, numeric or geohash column.

    ``sort_by`` sorts the rows within a partition's files, so filters on it can skip row groups.
    ``split_by`` names a high-cardinality column used to split large partitions evenly.
    ``rows_per_file`` is for highly compressible data, where size-based splits would give readers too few tasks.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str | None = None,
        sort_by: Sequence[str] = (),
        split_by: str | None = None,
        rows_per_file: int | None = None,
    ):
        self._spark = spark
        self._root = SharedPath(spark, path)
        self._partition_by = partition_by
        self._sort_by = sort_by
        self._split_by = split_by
        self._options = (
            {} if rows_per_file is None else {"maxRecordsPerFile": rows_per_file}
        )
        self._version: int | None = None

    def version(self) -> int:
        """Return the number of commits so far."""
        return self._manifest().version

    def exists(self) -> bool:
        return self.version() > 0

    def has(self, load: LoadId | None) -> bool:
        """Return whether ``load`` has already been applied."""
        return (
            load is not None
            and load.number <= self._manifest().last_load_by_writer.get(load.writer, -1)
        )

    def read(self, partitions: Iterable | None = None) -> DataFrame:
        """Read a snapshot of the table, or of the given partitions. Later commits do not affect it."""
        manifest = self._manifest()
        if manifest.schema is None:
            raise FileNotFoundError(f"no table at {self._root}")
        schema = StructType.fromJson(manifest.schema)
        write_dirs = manifest.write_by_partition
        selected = (
            write_dirs.keys()
            if partitions is None
            else write_dirs.keys() & self._folder_names(partitions)
        )
        if not selected:
            return self._spark.range(0).select(
                [F.lit(None).cast(c.dataType).alias(c.name) for c in schema]
            )
        paths = [f"{self._root}/{write_dirs[name]}/{name}" for name in sorted(selected)]
        reader = self._spark.read.schema(schema).option("basePath", str(self._root))
        return reader.parquet(*paths).select(*schema.names)

    def replace(
        self,
        df: DataFrame,
        partitions: Iterable | None = None,
        load: LoadId | None = None,
        clustered: bool = False,
    ) -> None:
        """Overwrite the whole table, or only the given partitions, which must cover every row of ``df``.

        Set ``clustered`` if ``df`` needs no further shuffle, e.g. when it comes from :meth:`cluster`.
        """
        if self.has(load):
            return
        manifest = self._manifest()
        written = self._write(df if clustered else self.cluster(df))
        replaced = (
            set(manifest.write_by_partition)
            if partitions is None
            else self._folder_names(partitions)
        )
        if partitions is not None and not written.keys() <= replaced:
            raise ValueError(
                f"rows lie outside the partitions to replace: {sorted(written.keys() - replaced)}"
            )
        retained = {
            name: write_dir
            for name, write_dir in manifest.write_by_partition.items()
            if name not in replaced
        }
        last_loads = manifest.last_load_by_writer | (
            {load.writer: load.number} if load else {}
        )
        next_manifest = _Manifest(
            manifest.version + 1, df.schema.jsonValue(), retained | written, last_loads
        )
        self._manifest_file(next_manifest.version).create_text(
            json.dumps(asdict(next_manifest))
        )

    def merge(
        self,
        changes: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        load: LoadId | None = None,
    ) -> None:
        """Overwrite the partitions affected by ``changes`` with ``merge_fn(existing, changes)``.

        A table that does not exist yet is treated as empty, with the schema of ``changes``.
        """
        if self.has(load):
            return
        if not self.exists():
            self.replace(merge_fn(changes.limit(0), changes), load=load)
        elif self._partition_by is None:
            self.replace(merge_fn(self.read(), changes), load=load)
        else:
            with cached(changes):
                affected_partitions = self.partitions_of(changes)
                self.replace(
                    merge_fn(self.read(affected_partitions), changes),
                    affected_partitions,
                    load,
                )

    def upsert(
        self,
        changes: DataFrame,
        keys: list[str],
        keep: Column | None = None,
        load: LoadId | None = None,
    ) -> None:
        """Upsert rows by their non-null keys. Changes that do not satisfy ``keep`` are applied as deletes."""

        def apply_changes(existing: DataFrame, updates: DataFrame) -> DataFrame:
            unchanged = existing.join(updates.select(*keys), keys, "left_anti")
            return (
                (updates if keep is None else updates.filter(keep))
                .select(*existing.columns)
                .unionByName(unchanged)
            )

        self.merge(changes, apply_changes, load)

    def cluster(self, df: DataFrame) -> DataFrame:
        """Shuffle rows to limit files per partition while spreading very large partitions over many tasks.

        Range partitioning balances rows across tasks, but needs an extra pass to compute the bounds.
        Rebalancing avoids that pass, but splits only partitions larger than Spark's advisory size.
        """
        if self._partition_by is None:
            return df
        if self._split_by is None:
            return df.hint("rebalance", self._partition_by)
        return df.repartitionByRange(self._partition_by, *self._sort_by, self._split_by)

    def partitions_of(self, df: DataFrame) -> list:
        """Collect the distinct partition values in ``df``."""
        return [row[0] for row in df.select(self._partition_by).distinct().collect()]

    def partition_sizes(self) -> dict[str, int]:
        """Return each partition's size in bytes, keyed by its value as a string."""
        write_dirs = self._manifest().write_by_partition
        return {
            name.partition("=")[2]: (self._root / f"{write_dir}/{name}").size()
            for name, write_dir in write_dirs.items()
        }

    def superseded_folders(self) -> list[str]:
        """List directories that the current version does not reference, for cleanup by a retention policy.

        An in-progress write or an older reader may still use them, so the policy should retain recent ones.
        """
        write_dirs = self._manifest().write_by_partition
        unreferenced = []
        for write_dir in self._root.names(f"{_WRITE_COLUMN}="):
            if write_dir not in write_dirs.values():
                unreferenced.append(f"{self._root}/{write_dir}")
            elif self._partition_by is not None:
                partitions = (self._root / write_dir).names(f"{self._partition_by}=")
                unreferenced += [
                    f"{self._root}/{write_dir}/{name}"
                    for name in partitions
                    if write_dirs.get(name) != write_dir
                ]
        return unreferenced

    def _write(self, df: DataFrame) -> dict[str, str]:
        write_dir = f"{_WRITE_COLUMN}=w{uuid.uuid4().hex}"
        output_path = self._root / write_dir
        if self._partition_by is None:
            df.write.options(**self._options).parquet(str(output_path))
            return {"": write_dir}
        output_df = (
            df.sortWithinPartitions(self._partition_by, *self._sort_by)
            if self._sort_by
            else df
        )
        output_df.write.options(**self._options).partitionBy(
            self._partition_by
        ).parquet(str(output_path))
        return dict.fromkeys(output_path.names(f"{self._partition_by}="), write_dir)

    def _folder_names(self, values: Iterable) -> set[str]:
        return {
            f"{self._partition_by}={_NULL_PARTITION if value is None else value}"
            for value in values
        }

    def _manifest_file(self, version: int) -> SharedPath:
        return self._root / f"_manifests/{version:012d}.json"

    def _manifest(self) -> _Manifest:
        """Load the latest manifest. Streams add one per micro-batch, so only the first call lists the directory."""
        if self._version is None:
            names = [
                name
                for name in (self._root / "_manifests").names()
                if name.endswith(".json")
            ]
            self._version = int(names[-1].removesuffix(".json")) if names else 0
        while self._manifest_file(self._version + 1).exists():
            self._version += 1
        return (
            _Manifest(**json.loads(self._manifest_file(self._version).read_text()))
            if self._version
            else _Manifest()
        )
