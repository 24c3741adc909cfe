"""Helpers for running streaming queries with exactly-once table writes."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from leafline.storage.scratch import cached
from leafline.storage.table import CommitMetadata, Table


def start(
    stream_df: DataFrame,
    folder: str,
    process_batch: Callable[[DataFrame, CommitMetadata], None],
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` on each micro-batch and checkpoints to ``{folder}/checkpoint``.

    By default the query processes all available data and stops. If ``every`` sets a trigger interval, such as
    ``"10 minutes"``, it keeps running. Spark replays an unfinished batch on restart, so ``process_batch`` also receives
    the batch ID as commit metadata. It should commit this with each write and skip tables that already have it.
    """
    writer = stream_df.writeStream.outputMode("update").option(
        "checkpointLocation", f"{folder}/checkpoint"
    )
    writer = (
        writer.trigger(availableNow=True)
        if every is None
        else writer.trigger(processingTime=every)
    )
    return writer.foreachBatch(
        lambda batch_df, batch_id: process_batch(batch_df, {"batch": batch_id})
    ).start()


def start_upsert_stream(
    aggregated_df: DataFrame,
    table: Table,
    keys: Sequence[str],
    every: str | None = None,
) -> StreamingQuery:
    """Upsert the changed rows of a streaming aggregation into ``table``. Batch replays are idempotent."""

    def upsert_batch(updates_df: DataFrame, metadata: CommitMetadata) -> None:
        # Repartition to drop any sort order left by the aggregation, which Spark 4.1 cannot write from a cache.
        with cached(updates_df.repartition(*keys)) as updates_df:
            table.merge(updates_df, keys, stamps=metadata)

    return start(aggregated_df, table.path, upsert_batch, every)


def merge_into_partitions(
    table: Table,
    df: DataFrame,
    combine: Callable[[DataFrame], DataFrame],
    metadata: CommitMetadata,
) -> None:
    """Rewrite the partitions affected by ``df``, applying ``combine`` to the union of their existing and new rows."""
    if table.has(metadata):
        return
    if not table.exists():
        table.overwrite(combine(df), metadata)
        return
    with cached(df):
        affected_partitions = table.partitions_of(df)
        table.overwrite_partitions(
            combine(df.unionByName(table.read(affected_partitions))),
            affected_partitions,
            metadata,
        )
