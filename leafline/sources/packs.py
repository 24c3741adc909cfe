"""Compact a folder's small files into *packs*.

A small tile's daily grid is only a few hundred bytes, but costs a disk block and an inode, or an object store
request. A pack is a compressed Parquet file with one row per file, stored in the folder those files belong to.
``DataRoots`` lists and opens them like regular files. Listing reads only their names, sizes and timestamps.
"""

import hashlib
import posixpath
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import substring_index

from leafline.operators.skew import n_tasks
from leafline.sources.per_file import TaskStorage

# A pack is read in full, so roll over to a new one once it reaches this file count or size.
MAX_PACK_FILES = 4096
MAX_PACK_BYTES = 16 << 20

_SCHEMA = pa.schema(
    dict(
        name=pa.string(),
        n_bytes=pa.int64(),
        landed_at=pa.timestamp("us"),
        content=pa.binary(),
    )
)


def _group_into_packs(
    files: Iterable[dict], get_content: Callable[[dict], bytes]
) -> Iterator[list[dict]]:
    members, size = {}, 0
    for file in files:
        name = posixpath.basename(file["path"])
        content = get_content(file)
        if name not in members and (
            len(members) >= MAX_PACK_FILES or size >= MAX_PACK_BYTES
        ):
            yield list(members.values())
            members, size = {}, 0
        members[name] = dict(
            name=name,
            n_bytes=len(content),
            landed_at=file["landed_at"],
            content=content,
        )
        size += len(content)
    yield list(members.values())


def _write_pack(members: list[dict], folder: str, storage: TaskStorage) -> None:
    """Write a pack named by its content hash, so task retries are idempotent."""
    buffer = pa.BufferOutputStream()
    options = dict(compression="zstd", use_dictionary=False, write_statistics=False)
    pq.write_table(pa.Table.from_pylist(members, _SCHEMA), buffer, **options)
    pack_bytes = buffer.getvalue().to_pybytes()
    storage.write(
        f"{folder}/{hashlib.sha256(pack_bytes).hexdigest()[:32]}.pack", pack_bytes
    )


def write_packs(
    files_df: DataFrame,
    folder: str,
    get_content: Callable[[dict], bytes] = itemgetter("content"),
) -> None:
    """Write files into packs under ``folder``, preserving each file's relative ``path`` and ``landed_at`` timestamp.

    ``get_content`` returns the bytes for a row. It runs on the executors, after rows have been grouped by folder.
    """

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        storage = TaskStorage()
        rows = (file for batch in batches for file in batch.to_pylist())
        for subfolder, subfolder_files in groupby(
            rows, lambda file: posixpath.dirname(file["path"])
        ):
            if ".." in subfolder.split("/"):
                raise ValueError(f"{subfolder} would leave {folder}")
            for members in _group_into_packs(subfolder_files, get_content):
                _write_pack(members, f"{folder}/{subfolder}", storage)
                yield pa.record_batch({"n_files": [len(members)]})

    files_df.repartitionByRange("path").sortWithinPartitions("path").mapInArrow(
        write_partition, "n_files BIGINT"
    ).count()


def list_packed_files(
    folder: str, pack_path: str, storage: TaskStorage
) -> list[tuple[str, int, int]]:
    """Return the name, size and timestamp (microseconds) of each file in a pack. Paths are relative to ``folder``."""
    subfolder, separator, pack_name = pack_path.rpartition("/")
    with storage.open(f"{folder}/{pack_path}") as source:
        names, sizes, times = (
            pq.ParquetFile(source)
            .read(["name", "n_bytes", "landed_at"], use_threads=False)
            .columns
        )
    names = [f"{subfolder}{separator}{name}#{pack_name}" for name in names.to_pylist()]
    return list(
        zip(names, sizes.to_pylist(), times.cast(pa.int64()).to_pylist(), strict=True)
    )


def repartition_files(files_df: DataFrame) -> DataFrame:
    """Repartition a file listing by ``path``, co-locating each pack's files so that the pack is read only once."""
    partition_key = substring_index("path", "#", -1)
    repartitioned_df = files_df.repartition(n_tasks(files_df), partition_key)
    return (
        repartitioned_df
        if files_df.isStreaming
        else repartitioned_df.sortWithinPartitions(partition_key)
    )
