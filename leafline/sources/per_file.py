"""Utilities for processing whole files inside Spark tasks."""

import posixpath
import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import suppress

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, struct
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

# A task flushes its results to Spark once they reach this size or row count.
MAX_BATCH_BYTES = 32 << 20
MAX_BATCH_ROWS = 10_000

# Maps Hadoop URI schemes to their Arrow equivalents, where they differ.
_ARROW_SCHEMES = {"s3a": "s3"}

# A packed file's URI is its logical path, followed by ``#`` and the name of the pack in the same folder.
PACK_NAME_PATTERN = re.compile(r"[0-9a-f]{32}\.pack")


def split_pack_path(uri: str) -> tuple[str, str | None]:
    """Split a URI into the file's logical path and its pack name (None if not packed). See ``packs``."""
    logical_path, separator, pack_name = uri.rpartition("#")
    return (
        (logical_path, pack_name)
        if separator and PACK_NAME_PATTERN.fullmatch(pack_name)
        else (uri, None)
    )


class TaskStorage:
    """Task-side file access for URIs such as ``/data/x`` or ``s3a://bucket/x``, with one connection per store."""

    def __init__(self):
        self._stores = {}
        self._pack, self._contents = None, {}

    def resolve(self, uri: str) -> tuple[fs.FileSystem, str]:
        """Resolve a URI to an Arrow file system and a path within it."""
        scheme, authority, path = re.fullmatch(
            r"(?s)(?:(\w+):(?://([^/]*))?)?(.*)", uri
        ).groups()
        if scheme in (None, "file"):
            return fs.LocalFileSystem(), path
        store_uri = f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority or ''}"
        if store_uri not in self._stores:
            self._stores[store_uri] = fs.FileSystem.from_uri(store_uri)
        filesystem, root = self._stores[store_uri]
        return filesystem, root.rstrip("/") + path

    def entries(
        self, uri: str, recursive: bool = False
    ) -> list[tuple[str, fs.FileInfo]]:
        """List a folder's entries, sorted by relative name. Return an empty list if the folder does not exist."""
        filesystem, path = self.resolve(f"{uri}/")
        file_infos = filesystem.get_file_info(
            fs.FileSelector(path, recursive=recursive, allow_not_found=True)
        )
        return sorted({entry.path[len(path) :]: entry for entry in file_infos}.items())

    def _packed(self, uri: str) -> bytes | None:
        """Return a packed file's bytes, or None if it is not packed. The most recently read pack is cached."""
        logical_path, pack_name = split_pack_path(uri)
        if pack_name is None:
            return None
        folder, _, name = logical_path.rpartition("/")
        if self._pack != (folder, pack_name):
            with self.open(f"{folder}/{pack_name}") as source:
                files = (
                    pq.ParquetFile(source)
                    .read(["name", "content"], use_threads=False)
                    .to_pydict()
                )
            self._pack, self._contents = (folder, pack_name), dict(
                zip(files["name"], files["content"], strict=True)
            )
        if name not in self._contents:
            raise FileNotFoundError(uri)
        return self._contents[name]

    def read(self, uri: str) -> bytes:
        """Read a file's contents as bytes."""
        if (content := self._packed(uri)) is not None:
            return content
        filesystem, path = self.resolve(uri)
        with filesystem.open_input_stream(path, compression=None) as stream:
            return stream.read()

    def open(self, uri: str) -> pa.NativeFile:
        """Open a file for random-access reads."""
        if (content := self._packed(uri)) is not None:
            return pa.BufferReader(content)
        filesystem, path = self.resolve(uri)
        return filesystem.open_input_file(path)

    def size(self, uri: str) -> int | None:
        """Return a file's size in bytes, or None if it does not exist."""
        with suppress(FileNotFoundError):
            if (content := self._packed(uri)) is not None:
                return len(content)
        filesystem, path = self.resolve(uri)
        return filesystem.get_file_info(path).size

    def write(self, uri: str, content: bytes) -> None:
        """Write a file atomically, creating its parent folder if needed."""
        filesystem, path = self.resolve(uri)
        folder = posixpath.dirname(path)
        temp_path = f"{folder}/.{uuid.uuid4().hex}.tmp"
        filesystem.create_dir(folder)
        with filesystem.open_output_stream(temp_path) as stream:
            stream.write(content)
        filesystem.move(temp_path, path)

    def move(self, source_uri: str, target_uri: str) -> None:
        """Rename a file within its store, creating the target folder if needed."""
        (filesystem, source_path), (_, target_path) = self.resolve(
            source_uri
        ), self.resolve(target_uri)
        filesystem.create_dir(posixpath.dirname(target_path))
        filesystem.move(source_path, target_path)


def _size_in_bytes(value: object) -> int:
    if isinstance(value, dict):
        return sum(map(_size_in_bytes, value.values()))
    return len(value) if isinstance(value, bytes) else getattr(value, "nbytes", 0)


def map_files(
    files_df: DataFrame,
    handle: Callable[[dict, TaskStorage], Iterable[dict]],
    result_ddl: str,
) -> DataFrame:
    """Call ``handle`` on each row and emit one row per result, adding the columns declared in ``result_ddl``.

    The input ``content`` column is dropped and the others pass through. Results are emitted in batches
    of bounded size, so memory usage does not depend on how much a small file expands.
    """
    passthrough_fields = [field for field in files_df.schema if field.name != "content"]
    schema = StructType(passthrough_fields + StructType.fromDDL(result_ddl).fields)
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        storage, rows, size = TaskStorage(), [], 0
        for file in (file for batch in batches for file in batch.to_pylist()):
            for result in handle(file, storage):
                rows.append(file | result)
                size += _size_in_bytes(result)
                if size >= MAX_BATCH_BYTES or len(rows) >= MAX_BATCH_ROWS:
                    yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                    rows, size = [], 0
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return files_df.mapInArrow(process_partition, schema)


def make_file_udf(
    handle: Callable[[dict, TaskStorage], object], return_type: str
) -> Callable[..., Column]:
    """Create a UDF that calls ``handle`` with each row's arguments as a dict keyed by column name.

    Results are emitted in batches of bounded size, as in ``map_files``. A UDF is an expression, however, so Catalyst
    pushes later filters on other columns below it, and filtered-out files are never opened.
    """
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def open_files(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        storage = TaskStorage()
        for batch in batches:
            values, size = [], 0
            for row_number, file in enumerate(batch.to_pylist(), 1):
                values.append(handle(file, storage))
                size += _size_in_bytes(values[-1])
                if size >= MAX_BATCH_BYTES or row_number == len(batch):
                    yield pa.array(values, arrow_type)
                    values, size = [], 0

    return lambda *columns: arrow_udf(open_files, return_type)(struct(*columns))


def content_if_there(file: dict, storage: TaskStorage) -> bytes:
    """Read the file at ``path``. Return empty bytes if it was deleted after listing, so it cannot block a stream."""
    try:
        return storage.read(file["path"])
    except FileNotFoundError:
        return b""


def read_file_content(file: dict, storage: TaskStorage) -> bytes:
    """Return the row's ``content`` if present, otherwise read the file at its ``path``."""
    return file["content"] if "content" in file else storage.read(file["path"])
