"""Resample sources to target weights with Poisson sampling, using only Spark SQL.

A source's sampling *rate* is the mean number of copies per document needed to reach its share of the
mixture. Each document's copy count is drawn from a Poisson distribution with that mean, by evaluating the
inverse CDF at a hash of the document. Sampling therefore depends on no other row and is deterministic
across clusters and retries. Sizes are in characters, plus one for the end of each document.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    coalesce,
    col,
    expr,
    first,
    floor,
    greatest,
    length,
    lit,
    sequence,
    shiftrightunsigned,
    sqrt,
    struct,
    to_json,
    xxhash64,
)

from leafline.llm.expressions import let
from leafline.operators.skew import skew_aware_join, repartition_for_compute
from leafline.storage.scratch import materialize

# Replication of a single document is split across tasks if it can have more copies than this.
COPIES_PER_TASK = 1000

OUTPUT_COLUMNS_ADDED = ("copy", "shuffle_key")


def poisson_quantile(mean: Column, probability: Column) -> Column:
    """Return the smallest count whose Poisson CDF is at least ``probability``, for any non-negative mean.

    The mass beyond nine standard deviations is below double precision. Within that range, probabilities are
    computed relative to the first count and then normalized, because ``exp(-mean)`` itself may underflow.
    """
    min_count = greatest(floor(mean - 9 * sqrt(mean)), lit(0))
    counts = sequence(min_count, ceil(mean + 9 * sqrt(mean)) + 9)

    def make_state(weight: Column, mass: Column, count: Column) -> Column:
        return struct(weight.alias("weight"), mass.alias("mass"), count.alias("count"))

    def scan_cdf(target: Column) -> Column:
        def accumulate(acc: Column, count: Column) -> Column:
            mass = acc["mass"] + acc["weight"]
            return make_state(
                acc["weight"] * mean / (count + 1),
                mass,
                acc["count"] + (mass < target).cast("long"),
            )

        return aggregate(counts, make_state(lit(1.0), lit(0.0), min_count), accumulate)

    return let(
        probability * scan_cdf(lit(0.0))["mass"],
        lambda target: scan_cdf(target)["count"],
    )


def _source_key() -> Column:
    """Wrap the source in a struct to get a null-safe join key."""
    return struct(col("source").cast("string").alias("source")).alias("origin")


def _text_size() -> Column:
    return (coalesce(length("text"), lit(0)) + 1).alias("size")


def temperature_weights(docs: DataFrame, temperature: float) -> DataFrame:
    """Return a ``weight`` of ``size ** (1 / temperature)`` per ``source``. Temperatures above 1 flatten the weights."""
    sizes = docs.select("source", _text_size()).groupBy("source")
    return sizes.agg(F.pow(F.sum("size"), 1 / temperature).alias("weight"))


def _sampling_rates(sizes: DataFrame, weights: DataFrame, epochs: float) -> DataFrame:
    """Return the sampling ``rate`` and the largest count of identical rows (``most_rows``) for each ``origin``."""
    weight = col("weight").cast("double")
    valid = (
        weights.filter((weight > 0) & (weight < float("inf")))
        .groupBy(_source_key())
        .agg(F.sum(weight).alias("weight"))
    )
    sources = materialize(sizes.join(valid, "origin", "left"))
    total_size, total_weight = sources.selectExpr(
        "coalesce(sum(size), 0)", "coalesce(sum(weight), 1)"
    ).first()
    rate = col("weight") / total_weight * (total_size * epochs) / col("size")
    # Round to float precision so that the summation order of the weights does not affect sampling.
    return sources.filter("weight > 0").select(
        "origin", rate.cast("float").cast("double").alias("rate"), "most_rows"
    )


def mix_sources(
    docs: DataFrame, weights: DataFrame, epochs: float = 1.0, seed: int = 0
) -> DataFrame:
    """Upsample or downsample each ``source`` to its share of ``weights`` (``source``, ``weight``).

    The expected output size is ``epochs`` times the size of ``docs``. The output has all input columns, followed by
    ``copy``, a zero-based index of each row's copies, and ``shuffle_key``, by which it is sorted. These two replace
    any input columns with the same names.

    Weights are normalized over the sources present, and duplicate entries for a source are summed. A null source
    is treated like any other. Sources without a positive, finite weight are dropped. Rows that differ in any column
    are sampled independently. Identical rows are sampled once with the sum of their means, which is equivalent to
    sampling each. Null or empty texts have size 1, long texts are not truncated, and rows with a null id are
    sampled normally. Empty input gives empty output.
    """
    if not epochs >= 0:
        raise ValueError("epochs must not be negative")
    docs = docs.drop(*OUTPUT_COLUMNS_ADDED)
    metadata_json = to_json(struct("*").dropFields("text"))
    identity = struct(
        col("doc_id"),
        xxhash64("text").alias("text"),
        xxhash64(metadata_json).alias("others"),
    )
    rows = docs.select(
        _source_key(),
        identity.alias("identity"),
        _text_size(),
        struct("*").alias("doc"),
    )

    by_identity = rows.groupBy("origin", "identity")
    row_stats = by_identity.agg(
        F.count("*").alias("n_rows"), F.sum("size").alias("size")
    )
    sizes = row_stats.groupBy("origin").agg(
        F.sum("size").alias("size"), F.max("n_rows").alias("most_rows")
    )
    rates = _sampling_rates(sizes, weights, epochs)
    max_identical, max_expected_copies = (
        rates.selectExpr("max(most_rows)", "max(most_rows * rate)").fillna(0).first()
    )

    # Run the two extra shuffles of the text only when needed. The result is the same either way.
    if max_identical > 1:
        rows = by_identity.agg(F.count("*").alias("n_rows"), first("doc").alias("doc"))
    else:
        rows = rows.withColumn("n_rows", lit(1))
    row_hash = xxhash64(lit(seed), "identity", "origin")
    uniform = (shiftrightunsigned(row_hash, 12) + 0.5) / 2**52
    n_copies = poisson_quantile(expr("rate * n_rows"), uniform)
    sampled = skew_aware_join(rows, rates, ["origin"]).select(
        "doc", row_hash.alias("draw"), n_copies.alias("n")
    )
    chunks = sampled.withColumn(
        "first",
        expr(f"explode(IF(n > 0, sequence(0, n - 1, {COPIES_PER_TASK}), NULL))"),
    )
    if max_expected_copies > COPIES_PER_TASK:
        chunks = repartition_for_compute(chunks, "draw", "first")
    copies = chunks.withColumn(
        "copy",
        expr(f"explode(sequence(first, least(first + {COPIES_PER_TASK}, n) - 1))"),
    )
    return copies.select(
        "doc.*", "copy", xxhash64("draw", "copy").alias("shuffle_key")
    ).orderBy("shuffle_key")
