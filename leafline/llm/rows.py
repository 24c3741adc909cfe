"""Row keys, deduplication and sampling for documents whose ids may be null or duplicated."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    greatest,
    length,
    lit,
    octet_length,
    pmod,
    struct,
    substr,
    when,
    xxhash64,
)

from leafline.operators.skew import skew_aware_join, spread
from leafline.storage.scratch import materialize

# Maximum number of characters that one document contributes to a training sample.
EXCERPT_CHARS = 16_384

# Target bytes per sample partition, independent of the shuffle partition count used for the corpus.
SAMPLE_TASK_BYTES = 1 << 20

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def select_ids_and_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text`` for the analysis operators, with enough partitions to use every core."""
    return spread(
        docs.select(col("doc_id").cast("long"), col("text").cast("string")),
        "doc_id",
        "text",
    )


def row_key() -> Column:
    """Build a composite key of id and text hash, which distinguishes documents with duplicate or null ids.

    Struct equality is null-safe for fields, so this works as a join key even when the id is null.
    """
    return struct(
        col("doc_id").cast("long").alias("doc_id"), xxhash64("text").alias("text_hash")
    )


def with_row_key(docs: DataFrame) -> DataFrame:
    """Add ``key`` and nest the input columns in a ``doc`` struct to avoid name collisions with intermediate columns."""
    return docs.select(row_key().alias("key"), struct("*").alias("doc"))


def deduplicate_by_group(docs: DataFrame, grouped: DataFrame) -> DataFrame:
    """Keep one row of ``docs`` per group. ``grouped`` maps each row's ``key`` to its group's canonical key, ``keeper``.

    Only non-canonical or duplicated keys are joined to the documents.
    """
    key_counts = grouped.groupBy("key", expr("key = keeper AS stays")).count()
    duplicate_keys = materialize(
        key_counts.filter("NOT stays OR count > 1").drop("count")
    )
    flagged = skew_aware_join(with_row_key(docs), duplicate_keys, ["key"], "left")
    deduplicated = flagged.filter("stays IS NULL")
    if not duplicate_keys.filter("stays").isEmpty():
        deduplicated = deduplicated.unionByName(
            flagged.filter("stays").dropDuplicates(["key"])
        )
    return deduplicated.select("doc.*")


def store(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Materialize ``df`` and have Spark delete its upstream shuffle files as soon as the write completes.

    Otherwise the files remain until the query plan is garbage collected, which may be half an hour later.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP)
    conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        return materialize(df, partition_by)
    finally:
        conf.set(_SHUFFLE_CLEANUP, previous_value)


def _excerpt(max_chars: int) -> Column:
    """Return the text, or a substring of ``max_chars`` characters at a hash-derived offset if it is longer."""
    start = pmod(xxhash64("text"), greatest(length("text") - max_chars, lit(0)) + 1) + 1
    may_exceed_limit = octet_length("text") > max_chars
    return when(
        may_exceed_limit, substr("text", start.cast("int"), lit(max_chars))
    ).otherwise(col("text"))


def _sample_by_hash(
    sizes: DataFrame, labels: DataFrame | None, n_rows: int
) -> pa.Table:
    """Return the first ``n_rows`` distinct rows in ``key`` hash order, limited to labelled rows if ``labels`` is given.

    The scan filters to a fraction of the hash range expected to hold about twice that many rows. If duplicates or
    unmatched labels leave too few, it is retried with the fraction scaled up to cover the shortfall.
    """
    n_target = 2 * n_rows + 100
    key_hash = xxhash64("key")
    fraction = n_target / max(
        sizes.count() if labels is None else min(sizes.count(), labels.count()), 1
    )
    while True:
        prefiltered = sizes.filter(key_hash <= (fraction - 0.5) * 2**64).distinct()
        candidates = (
            prefiltered if labels is None else prefiltered.join(labels, "doc_id")
        )
        sample = (
            candidates.drop("doc_id").orderBy(key_hash, "key").limit(n_rows).toArrow()
        )
        if len(sample) == n_rows or fraction >= 1:
            return sample
        fraction *= n_target / max(len(sample), 1)


def bounded_sample(
    docs: DataFrame,
    max_rows: int,
    max_bytes: int,
    labels: DataFrame | None = None,
    max_chars: int = EXCERPT_CHARS,
) -> DataFrame:
    """Sample the ``key`` and ``text`` of distinct documents in hash order, up to ``max_rows`` or ``max_bytes``.

    Texts longer than ``max_chars`` are cut to an excerpt of that length, so large documents are neither excluded nor
    able to dominate the sample. If ``labels`` (one row per ``doc_id``) is given, only labelled documents are sampled
    and the other label columns are included. Sampling runs on keys alone, so only the selected texts are shuffled.
    """
    excerpt = _excerpt(max_chars)
    size = coalesce(octet_length(excerpt), lit(0))
    table = _sample_by_hash(
        docs.select("doc_id", row_key().alias("key"), size.alias("size")),
        labels,
        max_rows,
    )
    sizes = table["size"].to_numpy()
    n_selected = np.searchsorted(np.cumsum(sizes), max_bytes, side="right")
    n_bytes = int(sizes[:n_selected].sum())
    selected_keys = docs.sparkSession.createDataFrame(table.slice(0, n_selected)).drop(
        "size"
    )
    sampled = docs.select(row_key().alias("key"), "text").join(
        broadcast(selected_keys), "key"
    )
    return (
        sampled.withColumn("text", excerpt)
        .dropDuplicates(["key"])
        .coalesce(n_bytes // SAMPLE_TASK_BYTES + 1)
    )
