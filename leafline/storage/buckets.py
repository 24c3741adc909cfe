"""Bucketed tables that avoid a shuffle in downstream joins and aggregations on the bucket key."""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from leafline.storage.filesystem import Folder
from leafline.storage.table import CommitMetadata


class BucketedTable:
    """A Parquet table that uses Spark's hash bucketing, with one sorted file per bucket.

    Spark stores the bucket spec in its catalog, which may not outlive the application. This class persists it
    alongside the data and registers it in the catalog only while opening the files. As with ``Table``,
    each write goes to a new folder and is committed atomically, and nothing is deleted.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._folder = Folder(spark, path)

    def _versions(self) -> list[str]:
        return [
            name for name in self._folder.entries("versions") if name.endswith(".json")
        ]

    def _layout(self) -> dict:
        if not self.exists():
            raise FileNotFoundError(f"No table has been stored at {self._folder.path}")
        return json.loads(self._folder.read_text(f"versions/{self._versions()[-1]}"))

    @contextmanager
    def _catalog_entry(self) -> Iterator[str]:
        """Yield a unique name for an external table and drop the table on exit, leaving its files in place."""
        table_name = f"leafline_{uuid.uuid4().hex}"
        try:
            yield table_name
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {table_name}")

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return bool(self._versions())

    def has(self, metadata: CommitMetadata) -> bool:
        """Return whether the latest commit contains all the given metadata entries."""
        return self.exists() and metadata.items() <= self._layout()["stamps"].items()

    @property
    def n_buckets(self) -> int:
        """The bucket count. Repartitioning by the key into this many partitions co-partitions rows with the table."""
        return self._layout()["n_buckets"]

    def overwrite(
        self,
        df: DataFrame,
        key: str,
        n_buckets: int,
        metadata: CommitMetadata | None = None,
    ) -> None:
        """Replace all rows. No shuffle occurs if ``df`` is already partitioned by ``key`` into ``n_buckets``."""
        version = len(self._versions()) + 1
        data_folder = f"_writes/w{uuid.uuid4().hex}"
        writer = (
            df.repartition(n_buckets, key).write.bucketBy(n_buckets, key).sortBy(key)
        )
        with self._catalog_entry() as table_name:
            writer.saveAsTable(
                table_name,
                format="parquet",
                path=f"{self._folder.address}/{data_folder}",
            )
        layout = dict(
            folder=data_folder,
            schema=df.schema.toNullable().toDDL(),
            key=key,
            n_buckets=n_buckets,
        )
        self._folder.publish_text(
            f"versions/{version:08d}.json",
            json.dumps(layout | {"stamps": metadata or {}}),
        )

    def read(self) -> DataFrame:
        """Read the latest version with its bucket spec, so a filter on the key can prune the scan to one bucket."""
        layout = self._layout()
        ddl_template = "({schema}) USING parquet CLUSTERED BY ({key}) SORTED BY ({key}) INTO {n_buckets} BUCKETS"
        with self._catalog_entry() as table_name:
            sql_args = {"location": f"{self._folder.address}/{layout['folder']}"}
            self.spark.sql(
                f"CREATE TABLE {table_name} {ddl_template.format(**layout)} LOCATION :location",
                sql_args,
            )
            return self.spark.table(table_name)
