"""Shuffle small records in compressed batches, with many records per row.

A corpus has one record per word, and a Spark row per record would take many times the space of the text.
Texts are therefore grouped into *shards* and keys are partitioned into *buckets*, both sized to fit a task.
A shard sends each bucket one *message*: a row holding its distinct keys for that bucket as compressed
columns. The bucket replies with a message of values in the same order. Even a hot key reaches its
bucket only once per shard.

With millions of buckets, a shard would have very few records per bucket. Messages are then routed in two
hops, through *relays* that rebatch them so that they stay full at any corpus size. A relay merges records
with the same key and fans the reply back out to each, so a bucket then receives a key once per relay.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import expr, monotonically_increasing_id

from leafline.llm.rows import select_ids_and_texts
from leafline.llm.texts import sizes_to_offsets, text_slices
from leafline.storage.scratch import materialize

MESSAGE_SCHEMA = "topic INT, sender BIGINT, receiver BIGINT, size BIGINT, keys ARRAY<BINARY>, values ARRAY<BINARY>"

Columns = Sequence[np.ndarray]

# A combiner: given each record's key index and the value columns, returns values aggregated to one record per key.
Merge = Callable[[np.ndarray, Columns], Columns]


@dataclass(frozen=True)
class TaskLimits:
    """Per-task size limits. They never affect results.

    A task needs about 25 times ``shard_bytes`` of memory, or 100 bytes for each of ``bucket_records``.
    With more than ``direct_buckets`` buckets, messages are routed through relays.
    """

    shard_bytes: int = 8 << 20
    bucket_records: int = 1 << 20
    direct_buckets: int = 8192


def store_shards(
    docs: DataFrame,
    encode: Callable[[pa.Array], tuple[np.ndarray, bytes]],
    shard_bytes: int,
) -> DataFrame:
    """Materialize documents as rows of about ``shard_bytes`` of text: ``shard``, ``doc_ids``, ``lengths``, ``content``.

    ``encode`` returns the lengths and content for a shard's texts. Shard ids are assigned at write time,
    so a later task retry cannot change which documents an id refers to.
    """

    def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_slices(batch["text"], shard_bytes):
                lengths, content = encode(batch["text"][chunk])
                list_values = [batch["doc_id"][chunk], pa.array(lengths, pa.int64())]
                list_columns = [
                    pa.ListArray.from_arrays([0, len(values)], values)
                    for values in list_values
                ]
                yield pa.record_batch(
                    [*list_columns, pa.array([content])],
                    ["doc_ids", "lengths", "content"],
                )

    shards = select_ids_and_texts(docs).mapInArrow(
        build_shards, "doc_ids ARRAY<BIGINT>, lengths ARRAY<BIGINT>, content BINARY"
    )
    return materialize(shards.withColumn("shard", monotonically_increasing_id()))


def iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Yield each row as a single-row table, so that only one shard or bucket is decoded at a time."""
    return (
        pa.table(batch.slice(row, 1)) for batch in batches for row in range(len(batch))
    )


def distinct_records(columns: Columns) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the sorted distinct records of ``columns`` and each input record's index into them."""
    inverse, distinct = pd.factorize(columns[0], sort=True)
    for column in columns[1:]:
        ranks, values = pd.factorize(column, sort=True)
        distinct, inverse = np.unique(
            inverse * len(values) + ranks, return_inverse=True
        )
    distinct_indices = np.empty(len(distinct), np.int64)
    distinct_indices[inverse] = np.arange(len(inverse))
    return [column[distinct_indices] for column in columns], inverse


def lookup_values(
    keys: Columns, values: Columns, query_keys: Columns
) -> list[np.ndarray]:
    """Look up ``query_keys`` in a table with unique keys, returning zeros for missing keys."""
    key_ids, query_ids = np.zeros(len(keys[0]), np.int64), np.zeros(
        len(query_keys[0]), np.int64
    )
    for column, query_column in zip(keys, query_keys, strict=True):
        codes, uniques = pd.factorize(column)
        query_codes = pd.Index(uniques).get_indexer(query_column)
        query_ids = np.where(
            (query_ids < 0) | (query_codes < 0),
            -1,
            query_ids * len(uniques) + query_codes,
        )
        key_ids, prefixes = pd.factorize(key_ids * len(uniques) + codes)
        query_ids = pd.Index(prefixes).get_indexer(query_ids)
    return [np.append(column, column.dtype.type(0))[query_ids] for column in values]


def compress_integers(values: np.ndarray, offsets: Sequence[int]) -> list[bytes]:
    """Encode each slice of 64-bit values between ``offsets`` as a block of zstd-compressed varints."""
    values = (
        values.view(np.uint64) if values.itemsize == 8 else values.astype(np.uint64)
    )
    widths = np.ones(len(values), np.uint8)
    for bits in range(7, int(values.max(initial=0)).bit_length(), 7):
        widths += values >= np.uint64(1 << bits)
    positions = sizes_to_offsets(widths)
    data = np.empty(positions[-1], np.uint8)
    byte_offsets = positions[offsets].tolist()
    positions = positions[:-1]
    while len(values):
        continued = values > 127
        data[positions] = values.astype(np.uint8) | (continued.view(np.uint8) << 7)
        continued = np.flatnonzero(continued)
        values = values[continued] >> np.uint64(7)
        positions = positions[continued] + 1
    compress = zstandard.ZstdCompressor(level=1).compress
    return [
        compress(data[start:end]) for start, end in zip(byte_offsets, byte_offsets[1:])
    ]


def decompress_integers(blocks: Sequence[bytes]) -> np.ndarray:
    """Decode compressed varint blocks into a single array of unsigned integers."""
    data = np.frombuffer(
        b"".join(map(zstandard.ZstdDecompressor().decompress, blocks)), np.uint8
    )
    positions = np.flatnonzero(data < 128)
    values = data[positions].astype(np.uint64)
    pending = np.arange(len(values))
    while len(continued := np.flatnonzero(data[positions - 1] > 127)):
        pending = pending[continued]
        positions = positions[continued] - 1
        values[pending] = (values[pending] << np.uint64(7)) | (data[positions] & 127)
    return values


def _build_messages(
    topics, senders, receivers, sizes: np.ndarray, keys: Columns, values: Columns
) -> pa.Table:
    offsets = sizes_to_offsets(sizes)

    def compress_columns(columns: Columns) -> pa.Array:
        blocks = [compress_integers(column, offsets) for column in columns]
        return pa.array(
            list(zip(*blocks)) if blocks else [[]] * len(sizes), pa.list_(pa.binary())
        )

    def to_column(value, dtype: type) -> np.ndarray:
        return np.broadcast_to(value, len(sizes)).astype(dtype)

    headers = [
        to_column(topics, np.int32),
        to_column(senders, np.int64),
        to_column(receivers, np.int64),
    ]
    names = ["topic", "sender", "receiver", "size", "keys", "values"]
    return pa.table(
        [
            *headers,
            sizes,
            compress_columns(_delta_encode(keys, offsets)),
            compress_columns(values),
        ],
        names,
    )


def _delta_encode(keys: Columns, offsets: np.ndarray) -> list[np.ndarray]:
    """Delta-encode sorted keys, restarting at each message and wherever an earlier column changes."""
    is_restart = np.zeros(offsets[-1], bool)
    deltas = []
    is_restart[offsets[:-1]] = True
    for column in keys:
        deltas.append(np.where(is_restart, column, column - np.roll(column, 1)))
        is_restart |= deltas[-1] != 0
    return deltas


def _delta_decode(deltas: Columns, offsets: np.ndarray) -> list[np.ndarray]:
    """Restore keys encoded by ``_delta_encode``."""
    is_restart, keys = np.zeros(offsets[-1], bool), []
    is_restart[offsets[:-1]] = True
    for column in deltas:
        totals = np.cumsum(column)
        starts = np.flatnonzero(is_restart)
        keys.append(
            totals
            - np.repeat(
                totals[starts] - column[starts], np.diff(starts, append=len(column))
            )
        )
        is_restart |= column != 0
    return keys


def send(
    sender: int,
    receivers: np.ndarray,
    keys: Columns,
    values: Columns = (),
    topic: int = 0,
) -> pa.Table:
    """Batch records into one message per receiver. Keys are unsigned and compress best when sorted."""
    order = _argsort_by_receiver(receivers)
    distinct_receivers, sizes = np.unique(receivers, return_counts=True)
    keys, values = ([column[order] for column in columns] for columns in (keys, values))
    return _build_messages(topic, sender, distinct_receivers, sizes, keys, values)


def _argsort_by_receiver(receivers: np.ndarray) -> np.ndarray:
    return np.argsort(
        receivers.astype(np.min_scalar_type(receivers.max(initial=0))), kind="stable"
    )


def filter_by_topic(messages: pa.Table, topic: int) -> pa.Table:
    """Return the messages for one topic, which all have the same columns."""
    return messages.filter(pc.equal(messages["topic"], topic))


def decode_messages(messages: pa.Table) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Decode the key and value columns of one or more messages as unsigned integers, in table order."""

    def decompress_columns(name: str) -> list[np.ndarray]:
        fields = range(len(messages[name][0]))
        return [
            decompress_integers(pc.list_element(messages[name], field).to_numpy())
            for field in fields
        ]

    return _delta_decode(
        decompress_columns("keys"), sizes_to_offsets(messages["size"].to_numpy())
    ), decompress_columns("values")


def build_replies(messages: pa.Table, values: Columns) -> pa.Table:
    """Build replies to the senders, with one value per column for each record of ``decode_messages(messages)``."""
    topics, senders, receivers, sizes = (
        messages[name].to_numpy() for name in ("topic", "sender", "receiver", "size")
    )
    return _build_messages(topics, receivers, senders, sizes, (), values)


def read_replies(
    replies: pa.Table, receivers: np.ndarray, n_columns: int, topic: int = 0
) -> np.ndarray:
    """Decode the value columns of ``replies``, in the order in which records were sent to ``receivers``."""
    values = np.empty((n_columns, len(receivers)), np.uint64)
    if len(receivers):
        _, values[:, _argsort_by_receiver(receivers)] = decode_messages(
            filter_by_topic(replies, topic).sort_by("sender")
        )
    return values


def per_bucket(
    sent: DataFrame,
    handle: Callable[[pa.Table], pa.Table],
    schema: str = MESSAGE_SCHEMA,
) -> DataFrame:
    """Group messages by receiver and apply ``handle`` to each group."""
    return sent.groupBy("receiver").applyInArrow(
        lambda received: handle(received), schema
    )


def apply_per_shard(
    shards: DataFrame,
    replies: DataFrame,
    handle: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str = MESSAGE_SCHEMA,
) -> DataFrame:
    """Apply ``handle`` to the row of each stored shard and the replies addressed to it, if any."""
    cogrouped = shards.groupBy("shard").cogroup(replies.groupBy("receiver"))
    return cogrouped.applyInArrow(lambda row, received: handle(row, received), schema)


def _deduplicate_relay_records(routing_keys: Columns) -> tuple[Columns, np.ndarray]:
    """Return a relay's distinct (bucket, key) records and inverse indices. Records without a key are not merged."""
    return (
        distinct_records(routing_keys)
        if len(routing_keys) > 1
        else (routing_keys, np.arange(len(routing_keys[0])))
    )


def _forward_requests(received: pa.Table, merge: Merge | None) -> pa.Table:
    routing_keys, values = decode_messages(received.sort_by("sender"))
    (buckets, *keys), inverse = _deduplicate_relay_records(routing_keys)
    values = merge(inverse, values) if keys and values else values
    return send(
        received["relay"][0].as_py(),
        buckets,
        keys,
        values,
        received["topic"][0].as_py(),
    )


def _relay_replies(received: pa.Table, replies: pa.Table) -> pa.Table:
    received = received.sort_by("sender")
    (buckets, *_), inverse = _deduplicate_relay_records(decode_messages(received)[0])
    reply_values = read_replies(
        replies, buckets, len(replies["values"][0]), received["topic"][0].as_py()
    )
    return build_replies(received, reply_values[:, inverse])


@dataclass(frozen=True)
class Buckets:
    """Routes records to ``count`` buckets: directly if ``per_relay`` is 1, else via relays serving that many each.

    Each bucket range has as many relays as buckets, with senders hash-partitioned across them, so a relay is no
    larger than a bucket.
    """

    count: int
    per_relay: int

    @classmethod
    def for_records(
        cls, spark: SparkSession, n_records: int, limits: TaskLimits
    ) -> "Buckets":
        """Choose enough buckets to keep each within its size limit and to use every core."""
        count = max(
            math.ceil(n_records / limits.bucket_records),
            2 * spark.sparkContext.defaultParallelism,
        )
        return cls(count, 1 if count <= limits.direct_buckets else math.isqrt(count))

    def send(
        self,
        sender: int,
        buckets: np.ndarray,
        keys: Columns,
        values: Columns = (),
        topic: int = 0,
    ) -> pa.Table:
        """Build the first-hop messages that route each record to its bucket."""
        if self.per_relay == 1:
            return send(sender, buckets, keys, values, topic)
        order = _argsort_by_receiver(buckets)
        keys, values = (
            [column[order] for column in columns]
            for columns in ((buckets, *keys), values)
        )
        return send(sender, keys[0] // np.uint64(self.per_relay), keys, values, topic)

    def deliver(self, sent: DataFrame, merge: Merge | None = None) -> DataFrame:
        """Return the records of ``sent`` as messages addressed to their buckets. Keys with values require ``merge``."""
        if self.per_relay == 1:
            return sent
        return self._by_relay(sent).applyInArrow(
            lambda received: _forward_requests(received, merge), MESSAGE_SCHEMA
        )

    def ask(
        self,
        sent: DataFrame,
        respond: Callable[[DataFrame], DataFrame],
        merge: Merge | None = None,
    ) -> DataFrame:
        """Deliver ``sent`` to ``respond`` and route its replies back to the senders."""
        replies = respond(self.deliver(sent, merge))
        if self.per_relay == 1:
            return replies
        return (
            self._by_relay(sent)
            .cogroup(replies.groupBy("topic", "receiver"))
            .applyInArrow(_relay_replies, MESSAGE_SCHEMA)
        )

    def _by_relay(self, sent: DataFrame) -> GroupedData:
        relay = expr(
            f"receiver * {self.per_relay} + pmod(xxhash64(sender), {self.per_relay})"
        )
        return sent.withColumn("relay", relay).groupBy("topic", "relay")
