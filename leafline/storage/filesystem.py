"""Lightweight metadata operations on any file system accessible to the Spark session."""

import uuid

from pyspark.sql import SparkSession

# Chunk size for passing bytes to the JVM.
_WRITE_CHUNK_BYTES = 4 << 20


class Folder:
    """A folder on the session's Hadoop file system. Names are resolved relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._new_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._root = self._new_path(self.path)
        self._fs = self._root.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    @property
    def address(self) -> str:
        """The folder's fully qualified URI, which resolves the same way on every node."""
        return self._fs.makeQualified(self._root).toString()

    def _child(self, name: str):
        return self._new_path(self._root, name)

    def exists(self, name: str = ".") -> bool:
        """Return whether the named file or folder exists."""
        return self._fs.exists(self._child(name))

    def entries(self, name: str = ".") -> list[str]:
        """Return the sorted names of a subfolder's direct children, or an empty list if it does not exist."""
        if not self.exists(name):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._fs.listStatus(self._child(name))
        )

    def matches(self) -> list[str]:
        """Treat the folder's path as a glob pattern and return the URIs of the matching folders."""
        statuses = self._fs.globStatus(self._root) or []
        return sorted(
            status.getPath().toString() for status in statuses if status.isDirectory()
        )

    def n_bytes(self) -> int:
        """Return the total size of all files at or below the folder's path, which may be a glob pattern."""
        statuses = self._fs.globStatus(self._root) or []
        return sum(
            self._fs.getContentSummary(status.getPath()).getLength()
            for status in statuses
        )

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Atomically create a small UTF-8 file. See ``publish``."""
        self.publish(name, text.encode())

    def publish(self, name: str, content: bytes) -> None:
        """Atomically create a file by writing a temporary file and renaming it. The target must not exist."""
        temp_path = self._child(f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            for offset in range(0, len(content), _WRITE_CHUNK_BYTES):
                stream.write(content[offset : offset + _WRITE_CHUNK_BYTES])
        finally:
            stream.close()
        if self.exists(name) or not self._fs.rename(temp_path, self._child(name)):
            raise FileExistsError(f"Another writer has published {self.path}/{name}")

    def create_temporary(self, prefix: str) -> str:
        """Create a subfolder that is deleted when the application exits, and return its path."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        temp_path = self._child(name)
        self._fs.mkdirs(temp_path)
        self._fs.deleteOnExit(temp_path)
        return f"{self.path}/{name}"
