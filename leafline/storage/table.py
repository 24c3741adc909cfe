"""Versioned Parquet tables with atomic commits, so an interrupted job cannot corrupt its output.

Spark's overwrite mode deletes old files before the new ones are complete, and cannot write to a
table it is reading. Here each write goes to a new folder and then commits a small JSON manifest
listing the folders that make up the table::

    _writes/write=w3f9a.../py=2021/part-....parquet
    versions/00000002.json

Readers use the latest manifest, so they never see a partial write. Nothing is deleted automatically;
``unused_folders`` lists what is safe to delete. Spark's scans skip names that start with an underscore, so reading the
table's folder as plain Parquet fails rather than returning stale rows. Concurrent writers are not supported.
"""

import json
import uuid
from collections.abc import Callable, Collection, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql.functions import broadcast
from pyspark.sql.types import IntegralType, StructType

from leafline.storage.filesystem import Folder

Partition = tuple[int, ...]
CommitMetadata = dict[str, str | int]

_WRITES_FOLDER = "_writes"

# Number of same-tier writes that ``accumulate`` compacts into one.
FAN_IN = 8

# Maximum number of partitions that ``overwrite_each`` writes concurrently.
MAX_PARALLEL_WRITES = 4


class Table:
    """A versioned Parquet table, optionally partitioned by non-null integer values.

    ``partition_by`` lists columns, or SQL expressions like ``year(date) AS year`` for partition columns
    hidden from readers. With ``rebalance``, rows are shuffled before a write so that a small partition
    gets one file and a large one is split over many tasks; tables with few partitions perform better
    without it. Layout options apply only at creation, and an existing table keeps its stored layout.

    A write may include ``stamps``: commit metadata that identifies the completed work and is committed
    atomically with the data. A restarted job checks this metadata to skip work it has already done.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
        rebalance: bool = False,
    ):
        self.spark = spark
        self._folder = Folder(spark, path)
        layout = {
            "partition_by": list(partition_by),
            "sort_by": list(sort_by),
            "rebalance": rebalance,
        }
        self._state = {
            "version": 0,
            "stamps": {},
            "folders": [],
            "accumulated": 0,
            **layout,
        }

    @property
    def path(self) -> str:
        """The table's root path."""
        return self._folder.path

    @property
    def version(self) -> int:
        """The number of commits so far."""
        return self._current()["version"]

    @property
    def stamps(self) -> CommitMetadata:
        """The latest value of each commit metadata key."""
        return self._current()["stamps"]

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self.version > 0

    def has(self, stamps: CommitMetadata) -> bool:
        """Return whether the table's commit metadata contains every key-value pair in ``stamps``."""
        return stamps.items() <= self.stamps.items()

    def partitions(self) -> set[Partition]:
        """Return the non-empty partitions."""
        manifest = self._current()
        return {
            _parse_partition_path(leaf)
            for leaf in self._leaves(manifest, manifest["folders"])
        }

    def partitions_of(self, df: DataFrame) -> set[Partition]:
        """Return the table partitions that the rows of ``df`` belong to."""
        return {
            tuple(row)
            for row in df.selectExpr(*self._current()["partition_by"])
            .distinct()
            .collect()
        }

    def read(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        """Read a snapshot of the table, optionally limited to ``partitions``. Later writes do not affect the result."""
        manifest = self._current()
        if not manifest["version"]:
            raise FileNotFoundError(f"No table has been stored at {self.path}")
        folders = manifest["folders"]
        if partitions is not None:
            folders = [
                leaf
                for leaf in self._leaves(manifest, folders)
                if _parse_partition_path(leaf) in partitions
            ]
        return self._scan(manifest, folders)

    def overwrite(self, df: DataFrame, stamps: CommitMetadata | None = None) -> None:
        """Replace all rows and all commit metadata."""
        self._publish(self._current() | {"stamps": {}}, df, [], stamps)

    def append(self, df: DataFrame, stamps: CommitMetadata | None = None) -> None:
        """Append rows without rewriting existing files."""
        manifest = self._current()
        self._publish(
            manifest, self._conform(manifest, df), manifest["folders"], stamps
        )

    def accumulate(
        self,
        df: DataFrame,
        stamps: CommitMetadata | None = None,
        combine: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> None:
        """Append a small batch with tiered compaction, keeping the folder count logarithmic in the batch count.

        Every ``FAN_IN``-th write in a tier is compacted with the preceding writes in that tier, using
        ``combine``. Each row is therefore rewritten a logarithmic number of times, and most writes do not
        touch existing files.
        """
        manifest = self._current()
        write_count = manifest["accumulated"] + 1
        retained_folders = manifest["folders"]
        tier_writes = write_count
        while tier_writes % FAN_IN == 0:
            tier_writes = tier_writes // FAN_IN
            retained_folders = retained_folders[: 1 - FAN_IN]
        if folders_to_compact := manifest["folders"][len(retained_folders) :]:
            df = df.unionByName(self._scan(manifest, folders_to_compact))
        self._publish(
            manifest,
            self._conform(manifest, combine(df)),
            retained_folders,
            stamps,
            write_count,
        )

    def overwrite_partitions(
        self,
        df: DataFrame,
        partitions: Collection[Partition],
        stamps: CommitMetadata | None = None,
    ) -> None:
        """Overwrite the given partitions with ``df``. A listed partition with no rows in ``df`` becomes empty."""
        manifest = self._current()
        self._publish(
            manifest,
            self._conform(manifest, df),
            self._leaves_outside(manifest, partitions),
            stamps,
        )

    def overwrite_each(
        self, updates: Mapping[Partition, tuple[DataFrame, CommitMetadata]]
    ) -> None:
        """Overwrite each partition in a separate commit with its own metadata. All DataFrames must share a schema.

        Writes run concurrently so that straggler tasks do not leave the cluster idle. Completed commits survive a failure.
        """
        base_manifest = self._current()
        pool = ThreadPoolExecutor(MAX_PARALLEL_WRITES)
        try:
            writes = []
            for df, _ in updates.values():
                df, write = self._conform(base_manifest, df), inheritable_thread_target(
                    self.spark
                )(self._write)
                writes.append((df.schema, pool.submit(write, base_manifest, df)))
            for (partition, (_, stamps)), (schema, future) in zip(
                updates.items(), writes, strict=True
            ):
                manifest = self._current()
                self._commit(
                    manifest,
                    schema,
                    [*self._leaves_outside(manifest, {partition}), future.result()],
                    stamps,
                )
        finally:
            pool.shutdown(cancel_futures=True)

    def merge(
        self,
        df: DataFrame,
        keys: Sequence[str],
        replacing: DataFrame | None = None,
        stamps: CommitMetadata | None = None,
    ) -> None:
        """Upsert and delete by key, rewriting only the affected partitions.

        Existing rows whose key is in ``replacing`` are removed, and ``df`` is inserted. ``replacing`` defaults
        to ``df``; otherwise it must contain the keys of ``df`` plus any keys to delete. It is evaluated twice,
        so it should be materialized. A key must always map to the same partition.
        """
        if not self.exists():
            self.overwrite(df, stamps)
            return
        replacing = df if replacing is None else replacing
        affected_partitions = self.partitions_of(replacing)
        unchanged_df = self.read(affected_partitions).join(
            replacing, list(keys), "left_anti"
        )
        self.overwrite_partitions(
            unchanged_df.unionByName(df), affected_partitions, stamps
        )

    def cluster(
        self, df: DataFrame, keys: Sequence[str]
    ) -> tuple[DataFrame, WindowSpec]:
        """Range-partition ``df`` by the table's partition columns and ``keys``, and return it with a matching window spec.

        Neither that window nor ``rewrite`` needs another shuffle. ``df`` is evaluated twice, so it should be materialized.
        """
        manifest = self._current()
        range_columns = list(dict.fromkeys([*_partition_column_names(manifest), *keys]))
        return _with_partition_columns(manifest, df).repartitionByRange(
            *range_columns
        ), Window.partitionBy(*range_columns)

    def rewrite(
        self, df: DataFrame, changes_df: DataFrame, stamps: CommitMetadata | None = None
    ) -> None:
        """Overwrite the partitions affected by ``changes_df`` with the corresponding rows of ``df``.

        The write is not rebalanced, so ``df`` keeps the distribution produced by ``cluster``.
        """
        manifest = self._current()
        affected_partitions = self.partitions_of(changes_df)
        df = self._conform(manifest, df)
        if columns := _partition_column_names(manifest):
            partitions_df = self.spark.createDataFrame(
                list(affected_partitions), ", ".join(f"{col} BIGINT" for col in columns)
            )
            df = (
                _with_partition_columns(manifest, df)
                .join(broadcast(partitions_df), columns, "left_semi")
                .select(*df.columns)
            )
        write_folder = self._write(
            manifest | {"rebalance": False}, df if affected_partitions else df.limit(0)
        )
        self._commit(
            manifest,
            df.schema,
            [*self._leaves_outside(manifest, affected_partitions), write_folder],
            stamps,
        )

    def compact(self) -> None:
        """Compact a table fragmented by many appends, preserving its rows and commit metadata."""
        self.overwrite(self.read(), self.stamps)

    def unused_folders(self) -> list[str]:
        """List the folders of superseded or uncommitted writes, which are safe to delete while no job is running."""
        manifest = self._current()
        all_folders = self._leaves(
            manifest,
            [
                f"{_WRITES_FOLDER}/{name}"
                for name in self._folder.entries(_WRITES_FOLDER)
            ],
        )
        unused = set(all_folders) - set(self._leaves(manifest, manifest["folders"]))
        return [f"{self.path}/{leaf}" for leaf in sorted(unused)]

    def _current(self) -> dict:
        """Return the latest manifest. Once a version is cached, check only for newer ones instead of listing them all."""
        version = self._state["version"]
        if not version:
            manifest_files = [
                name
                for name in self._folder.entries("versions")
                if name.endswith(".json")
            ]
            version = (
                int(manifest_files[-1].removesuffix(".json")) if manifest_files else 0
            )
        while self._folder.exists(_version_file(version + 1)):
            version += 1
        if version != self._state["version"]:
            self._state = json.loads(self._folder.read_text(_version_file(version)))
        return self._state

    def _scan(self, manifest: dict, folders: list[str]) -> DataFrame:
        schema = StructType.fromJson(manifest["schema"])
        if not folders:
            return self.spark.createDataFrame([], schema).limit(0)
        reader = self.spark.read.schema(schema).option(
            "basePath", f"{self.path}/{_WRITES_FOLDER}"
        )
        return reader.parquet(*(f"{self.path}/{folder}" for folder in folders)).select(
            *schema.names
        )

    def _leaves(self, manifest: dict, folders: list[str]) -> list[str]:
        """Expand top-level write folders into their leaf partition folders."""
        for column in _partition_column_names(manifest):
            expanded_folders = []
            for folder in folders:
                if f"/{column}=" in folder:
                    expanded_folders.append(folder)
                else:
                    expanded_folders += [
                        f"{folder}/{name}"
                        for name in self._folder.entries(folder)
                        if "=" in name
                    ]
            folders = expanded_folders
        return folders

    def _leaves_outside(
        self, manifest: dict, partitions: Collection[Partition]
    ) -> list[str]:
        return [
            leaf
            for leaf in self._leaves(manifest, manifest["folders"])
            if _parse_partition_path(leaf) not in partitions
        ]

    def _conform(self, manifest: dict, df: DataFrame) -> DataFrame:
        """Validate column names and types against the table schema, and reorder the columns to match it."""
        if not manifest["version"]:
            return df
        table_schema = StructType.fromJson(manifest["schema"])
        if {
            field.name: field.dataType.simpleString() for field in table_schema
        } != dict(df.dtypes):
            raise ValueError(
                f"{self.path} holds {table_schema.simpleString()}, not {df.schema.simpleString()}"
            )
        return df.select(*table_schema.names)

    def _publish(
        self,
        manifest: dict,
        df: DataFrame,
        retained_folders: list[str],
        stamps: CommitMetadata | None,
        write_count: int = 0,
    ) -> None:
        self._commit(
            manifest,
            df.schema,
            [*retained_folders, self._write(manifest, df)],
            stamps,
            write_count,
        )

    def _write(self, manifest: dict, df: DataFrame) -> str:
        """Write ``df`` to a new folder and return its relative path. Readers do not see it until it is committed."""
        partition_by = _partition_column_names(manifest)
        df = _with_partition_columns(manifest, df)
        if not all(
            isinstance(df.schema[column].dataType, IntegralType)
            for column in partition_by
        ):
            raise TypeError(f"Partition columns must be integers: {partition_by}")
        if manifest["rebalance"]:
            df = df.hint("rebalance", *partition_by)
        if manifest["sort_by"]:
            df = df.sortWithinPartitions(*partition_by, *manifest["sort_by"])
        # Hive-style partition naming lets a single scan read the folders of many writes.
        write_folder = f"{_WRITES_FOLDER}/write=w{uuid.uuid4().hex}"
        df.write.partitionBy(*partition_by).parquet(f"{self.path}/{write_folder}")
        return write_folder

    def _commit(
        self,
        manifest: dict,
        schema: StructType,
        folders: list[str],
        stamps: CommitMetadata | None,
        write_count: int = 0,
    ) -> None:
        manifest = manifest | {
            "version": manifest["version"] + 1,
            "stamps": manifest["stamps"] | (stamps or {}),
            "schema": schema.jsonValue(),
            "folders": folders,
            "accumulated": write_count,
        }
        self._folder.publish_text(
            _version_file(manifest["version"]), json.dumps(manifest)
        )


def _version_file(version: int) -> str:
    return f"versions/{version:08d}.json"


def _partition_column_names(manifest: dict) -> list[str]:
    return [expr.split()[-1] for expr in manifest["partition_by"]]


def _with_partition_columns(manifest: dict, df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "*", *(expr for expr in manifest["partition_by"] if expr not in df.columns)
    )


def _parse_partition_path(partition_path: str) -> Partition:
    return tuple(
        int(segment.split("=")[1]) for segment in partition_path.split("/")[2:]
    )
