"""Artifacts that persist across Spark applications, such as fitted models and pipeline stage checkpoints."""

import json
import uuid
from collections.abc import Mapping, Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from leafline.storage.filesystem import Folder
from leafline.storage.scratch import write_large_rows

MANIFEST = "manifest.json"


class ArtifactBundle:
    """A write-once directory of Parquet tables and metadata values that are committed together.

    The manifest is written last as the commit marker, so an interrupted save is ignored and can be retried.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._folder = Folder(spark, path)

    def exists(self) -> bool:
        """Return whether the bundle has been committed."""
        return self._folder.exists(MANIFEST)

    def save(
        self,
        tables: Mapping[str, DataFrame],
        values: Mapping,
        partition_by: Sequence[str] = (),
    ) -> None:
        """Save ``values`` as JSON and write each table, partitioned by the ``partition_by`` columns it contains."""
        if self.exists():
            raise FileExistsError(f"{self._folder.path} is taken; choose a new folder")
        attempt_dir = f"tables-{uuid.uuid4().hex}"
        for name, df in tables.items():
            partition_cols = [column for column in partition_by if column in df.columns]
            write_large_rows(
                df, f"{self._folder.path}/{attempt_dir}/{name}", partition_cols
            )
        schemas = {name: df.schema.jsonValue() for name, df in tables.items()}
        self._folder.publish_text(
            MANIFEST,
            json.dumps({"folder": attempt_dir, "schemas": schemas, "values": values}),
        )

    @property
    def values(self) -> dict:
        """The metadata values stored in the manifest."""
        return self._manifest["values"]

    def location(self, name: str) -> str:
        """Return the directory of a saved table, which any Parquet reader can open."""
        return f"{self._folder.path}/{self._manifest['folder']}/{name}"

    def table(self, name: str) -> DataFrame:
        """Read a saved table using the schema recorded in the manifest."""
        schema = StructType.fromJson(self._manifest["schemas"][name])
        return self.spark.read.schema(schema).parquet(self.location(name))

    @cached_property
    def _manifest(self) -> dict:
        if not self.exists():
            raise FileNotFoundError(f"Nothing has been saved at {self._folder.path}")
        return json.loads(self._folder.read_text(MANIFEST))
