"""A batch and streaming Spark data source that lists the files in data roots.

Rows contain only file metadata. Files are opened later in the plan, where a shuffle can distribute a large
folder across all tasks, and where filters and joins have already dropped the files that are not needed.
"""

import fnmatch
import hashlib
import json
import operator
import re
import zlib
from collections.abc import Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceStreamReader,
    Filter,
    InputPartition,
    Not,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from leafline.sources.folders import OBSERVATIONS_FOLDER, WEATHER_FOLDER
from leafline.sources.packs import list_packed_files
from leafline.sources.per_file import PACK_NAME_PATTERN, TaskStorage, split_pack_path

FORMAT = "leafline_files"

# Number of folders a stream lists concurrently, and the default maximum number of files per micro-batch.
LISTING_THREADS, FILES_PER_BATCH = 16, 100_000

# Filters that support folder pruning, keyed by Spark filter class name.
_FILTER_OPERATORS = {
    "EqualTo": operator.eq,
    "EqualNullSafe": operator.eq,
    "GreaterThan": operator.gt,
    "GreaterThanOrEqual": operator.ge,
    "LessThan": operator.lt,
    "LessThanOrEqual": operator.le,
    "In": lambda value, values: value in values,
    "StringStartsWith": str.startswith,
}

# A file's name relative to its folder, size in bytes, and modification time in microseconds.
FileMetadata = tuple[str, int, int]


def _list_subfolders(uri: str, storage: TaskStorage) -> list[str]:
    return [
        name
        for name, entry in storage.entries(uri)
        if entry.type == fs.FileType.Directory
    ]


def _list_files(uri: str, storage: TaskStorage) -> list[FileMetadata]:
    files = []
    for name, entry in storage.entries(uri, recursive=True):
        if entry.is_file and PACK_NAME_PATTERN.fullmatch(entry.base_name):
            files += list_packed_files(uri, name, storage)
        elif entry.is_file:
            files.append((name, entry.size, entry.mtime_ns // 1000))
    return files


def _expand_glob(pattern: str, storage: TaskStorage) -> list[str]:
    """Expand an absolute glob into folder paths. Supports ``*``, ``?``, ``[...]`` and ``{a,b}``."""
    if braces := re.search(r"\{([^{}]*)\}", pattern):
        choices = (
            pattern[: braces.start()] + choice + pattern[braces.end() :]
            for choice in braces[1].split(",")
        )
        return sorted(
            {folder for choice in choices for folder in _expand_glob(choice, storage)}
        )
    parent, _, name = pattern.rpartition("/")
    if not re.search(r"[*?[]", pattern):
        return [pattern]
    folders, name = _expand_glob(parent, storage), name.replace("[^", "[!")
    return [
        f"{folder}/{match}"
        for folder in folders
        for match in fnmatch.filter(_list_subfolders(folder, storage), name)
    ]


@dataclass(frozen=True)
class _FileKind:
    """Layout of one kind of file: stored under ``folder`` in each root, with a subfolder per ``key`` column value."""

    folder: str
    key: str
    key_type: pa.DataType

    @property
    def schema(self) -> pa.Schema:
        path_fields = {
            "path": pa.string(),
            "tile": pa.string(),
            self.key: self.key_type,
            "file_name": pa.string(),
        }
        return pa.schema(
            path_fields | {"landed_at": pa.timestamp("us"), "n_bytes": pa.int64()}
        )

    def subfolders(self, root: str, storage: TaskStorage) -> list[str]:
        names = _list_subfolders(f"{root}/{self.folder}", storage)
        valid_names = (
            name
            for name in names
            if self.key_type == pa.string() or re.fullmatch(r"[+-]?[0-9]{1,18}", name)
        )
        return [f"{root}/{self.folder}/{name}" for name in valid_names]

    def keys_of(self, subfolder: str) -> dict:
        root, _, name = subfolder.rpartition(f"/{self.folder}/")
        return {
            "tile": root.rpartition("/")[2],
            self.key: name if self.key_type == pa.string() else int(name),
        }

    def rows(self, subfolder: str, files: Iterable[FileMetadata]) -> pa.RecordBatch:
        keys = self.keys_of(subfolder)
        rows = [
            dict(
                keys,
                path=f"{subfolder}/{name}",
                file_name=split_pack_path(name)[0],
                landed_at=mtime,
                n_bytes=n_bytes,
            )
            for name, n_bytes, mtime in files
        ]
        return pa.RecordBatch.from_pylist(rows, self.schema)


FILE_KINDS = {
    "observations": _FileKind(OBSERVATIONS_FOLDER, "species_id", pa.int64()),
    "weather": _FileKind(WEATHER_FOLDER, "resolution", pa.string()),
}


@dataclass(frozen=True)
class _ContentAddressedStore:
    """A folder of JSON values keyed by content hash, so a key always resolves to the same value."""

    folder: str

    def put(self, value: object, storage: TaskStorage) -> str:
        payload = json.dumps(value).encode()
        digest = hashlib.sha256(payload).hexdigest()
        if storage.size(f"{self.folder}/{digest}") is None:
            storage.write(f"{self.folder}/{digest}", zlib.compress(payload))
        return digest

    def get(self, digest: str, storage: TaskStorage) -> list:
        return (
            json.loads(zlib.decompress(storage.read(f"{self.folder}/{digest}")))
            if digest
            else []
        )

    def latest(self, storage: TaskStorage) -> list:
        """Return the last value stored by ``put_latest``, or an empty list if there is none."""
        pointer = f"{self.folder}/.latest"
        return self.get(
            storage.read(pointer).decode() if storage.size(pointer) else "", storage
        )

    def put_latest(self, value: object, storage: TaskStorage) -> str:
        digest = self.put(value, storage)
        storage.write(f"{self.folder}/.latest", digest.encode())
        return digest

    def all(self, storage: TaskStorage) -> list[list]:
        return [
            self.get(name, storage)
            for name, _ in storage.entries(self.folder)
            if not name.startswith(".")
        ]


class _FileListingReader(DataSourceReader):
    """Batch reader that lists files on the executors, pruning tiles and subfolders with pushed-down filters.

    Spark 4.1 caches one plan per loaded table: the last scan to push filters sets the plan for all others, even within
    a query. Each scan therefore records its filters in ``notes``, and the plan covers the union of all recorded scans.
    Spark reapplies every filter, so listing extra files is safe. Without ``notes``, pruning is disabled.
    """

    def __init__(
        self,
        roots: str,
        kind: _FileKind,
        notes: _ContentAddressedStore | None,
        n_tasks: int,
    ):
        self.roots = roots
        self.kind = kind
        self.notes = notes
        self.n_tasks = n_tasks
        self.scans = [[]]

    def pushFilters(self, filters: list[Filter]) -> list[Filter]:
        if self.notes:
            conditions, storage = [], TaskStorage()
            for pushed in filters:
                predicate = pushed.child if isinstance(pushed, Not) else pushed
                if type(
                    predicate
                ).__name__ in _FILTER_OPERATORS and predicate.attribute in (
                    ("tile",),
                    (self.kind.key,),
                ):
                    conditions.append(
                        (
                            *predicate.attribute,
                            type(predicate).__name__,
                            predicate.value,
                            predicate is pushed,
                        )
                    )
            self.notes.put(conditions, storage)
            self.scans = self.notes.all(storage)
        return filters

    def _is_wanted(self, keys: dict) -> bool:
        def matches(
            column: str, comparison: str, value: object, expected: bool
        ) -> bool:
            return (
                column not in keys
                or _FILTER_OPERATORS[comparison](keys[column], value) == expected
            )

        return any(
            all(matches(*condition) for condition in conditions)
            for conditions in self.scans
        )

    def partitions(self) -> Sequence[InputPartition]:
        """Distribute roots across tasks, sharding each root's subfolders when there are fewer roots than tasks."""
        roots = _expand_glob(self.roots, TaskStorage())
        roots = [
            root for root in roots if self._is_wanted({"tile": root.rpartition("/")[2]})
        ]
        n_groups = max(min(len(roots), self.n_tasks), 1)
        n_shards = self.n_tasks // n_groups
        groups = [roots[i::n_groups] for i in range(n_groups)]
        return [
            InputPartition((group, shard, n_shards))
            for group in groups
            for shard in range(n_shards)
        ]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        (roots, shard, n_shards), storage = partition.value, TaskStorage()
        for subfolder in (
            subfolder
            for root in roots
            for subfolder in self.kind.subfolders(root, storage)
        ):
            if zlib.crc32(subfolder.encode()) % n_shards == shard and self._is_wanted(
                self.kind.keys_of(subfolder)
            ):
                yield self.kind.rows(subfolder, _list_files(subfolder, storage))


class _FileListingStreamReader(DataSourceStreamReader):
    """Stream reader that emits each file once, regardless of name or age, and again if its size or mtime changes.

    An offset references a *snapshot* in ``notes``, which references one listing per subfolder. A micro-batch is the
    diff of two snapshots, so replays are deterministic even if more files have arrived. Listings of unchanged
    subfolders are shared between snapshots and never read. No process holds more than a few listings at a time.

    Each snapshot adds at most ``max_files`` files to the previous one, so a backlog is processed in batches.
    """

    def __init__(
        self,
        roots: str,
        kind: _FileKind,
        notes: _ContentAddressedStore,
        n_tasks: int,
        max_files: int,
    ):
        self.roots = roots
        self.kind = kind
        self.notes = notes
        self.n_tasks = n_tasks
        self.max_files = max_files

    def _files(self, digest: str, storage: TaskStorage) -> set[FileMetadata]:
        return set(map(tuple, self.notes.get(digest, storage)))

    def _admitted(
        self, listings: Iterable[tuple[str, str]], storage: TaskStorage
    ) -> Iterator[tuple[str, str]]:
        snapshot = dict(self.notes.latest(storage))
        quota = self.max_files
        for subfolder, digest in listings:
            admitted_digest = snapshot.get(subfolder, "")
            if digest != admitted_digest and quota > 0:
                files = self._files(digest, storage)
                new_files = sorted(files - self._files(admitted_digest, storage))
                admitted_digest = self.notes.put(
                    sorted(files - set(new_files[quota:])), storage
                )
                quota = quota - len(new_files)
            yield subfolder, admitted_digest

    def initialOffset(self) -> dict:
        return {"snapshot": ""}

    def latestOffset(self) -> dict:
        storage = TaskStorage()

        def store_listings(root: str) -> list[tuple[str, str]]:
            subfolders = self.kind.subfolders(root, storage)
            return [
                (subfolder, self.notes.put(_list_files(subfolder, storage), storage))
                for subfolder in subfolders
            ]

        with ThreadPoolExecutor(LISTING_THREADS) as pool:
            listings = [
                entry
                for entries in pool.map(
                    store_listings, _expand_glob(self.roots, storage)
                )
                for entry in entries
            ]
        return {
            "snapshot": self.notes.put_latest(
                list(self._admitted(listings, storage)), storage
            )
        }

    def partitions(self, start: dict, end: dict) -> Sequence[InputPartition]:
        before, after = (
            dict(self.notes.get(offset["snapshot"], TaskStorage()))
            for offset in (start, end)
        )
        changes = [
            (folder, old, new)
            for folder, new in after.items()
            if (old := before.get(folder, "")) != new
        ]
        n_groups = max(min(len(changes), self.n_tasks), 1)
        return [InputPartition(changes[i::n_groups]) for i in range(n_groups)]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        storage = TaskStorage()
        for subfolder, old_digest, new_digest in partition.value:
            yield self.kind.rows(
                subfolder,
                sorted(
                    self._files(new_digest, storage) - self._files(old_digest, storage)
                ),
            )


class LandedFilesDataSource(DataSource):
    """Lists files of one ``kind`` (``observations`` or ``weather``) in the data roots matching the absolute ``path``.

    ``notes`` is a state folder on shared storage, dedicated to one table or stream. A stream needs it for as long as
    its checkpoint. ``tasks`` limits the number of tasks, and ``files_per_batch`` limits the size of a micro-batch.
    """

    @classmethod
    def name(cls) -> str:
        return FORMAT

    def schema(self) -> StructType:
        return from_arrow_schema(
            FILE_KINDS[self.options["kind"]].schema, prefer_timestamp_ntz=True
        )

    def _settings(self) -> tuple:
        notes = (
            _ContentAddressedStore(self.options["notes"])
            if "notes" in self.options
            else None
        )
        return (
            self.options["path"],
            FILE_KINDS[self.options["kind"]],
            notes,
            int(self.options.get("tasks", 64)),
        )

    def reader(self, schema: StructType) -> DataSourceReader:
        return _FileListingReader(*self._settings())

    def streamReader(self, schema: StructType) -> DataSourceStreamReader:
        if "notes" not in self.options:
            raise ValueError("A stream of arrivals needs a folder for its notes")
        return _FileListingStreamReader(
            *self._settings(), int(self.options.get("files_per_batch", FILES_PER_BATCH))
        )


def register(spark: SparkSession) -> None:
    """Register the data source and enable Python filter pushdown, which it requires."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(LandedFilesDataSource)
