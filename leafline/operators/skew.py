"""Skew-resistant deduplication, join and repartitioning operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    desc,
    lit,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)

# Number of salt buckets per key in flag_last.
N_SALT_BUCKETS = 4096

# Lookup rows are at most a few hundred bytes, so this keeps a broadcast under roughly 50 MB.
MAX_BROADCAST_ROWS = 200_000


def n_tasks(df: DataFrame) -> int:
    """Return the target task count for a shuffle: one per shuffle partition, and at least one per core."""
    spark = df.sparkSession
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def dedup_keep_last(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *aggs: Column
) -> DataFrame:
    """Keep the last row per key and compute any ``aggs`` over all rows of that key. Null keys form one group.

    Duplicates are aggregated map-side first, so even a key repeated a billion times shuffles
    only one row per task.
    """
    value_columns = [name for name in df.columns if name not in (*keys, *order_by)]
    last_row = F.max(struct(*order_by, *value_columns)).alias("_last")
    return df.groupBy(*keys).agg(last_row, *aggs).select("*", "_last.*").drop("_last")


def flag_last(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Keep every row and add ``is_last``, true for the last row per key.

    A window partitioned by the key alone would sort a hot key in one task. Instead, rows are ranked
    within salt buckets first, and only the top row of each bucket is ranked across the key.
    """
    salted_window = Window.partitionBy(*keys, "_piece").orderBy(*map(desc, order_by))
    is_last_in_bucket = row_number().over(salted_window) == 1
    final_bucket = -1
    return (
        df.withColumn("_piece", pmod(xxhash64(*order_by), lit(N_SALT_BUCKETS)))
        .withColumn(
            "_piece", when(is_last_in_bucket, final_bucket).otherwise(col("_piece"))
        )
        .withColumn("is_last", is_last_in_bucket & (col("_piece") == final_bucket))
        .drop("_piece")
    )


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    counts: DataFrame | None = None,
) -> DataFrame:
    """Inner or left join, salted so that no key sends a task more than half an average partition of ``facts``.

    Each hot key gets as many salt buckets as it needs, and only the lookup rows of hot keys are replicated.
    There can be at most twice as many hot keys as tasks, which bounds their broadcast. ``facts`` is scanned three
    times, so it should be materialized, unless the caller passes materialized ``counts``: one row per key with
    the ``count`` of its fact rows.

    The salt is a hash of the row's values and its input partition id. Identical rows from different partitions
    can therefore land in different buckets, and task retries are deterministic because row order is not used.
    """
    keys = list(keys)
    n_facts = (
        facts.count()
        if counts is None
        else counts.selectExpr("coalesce(sum(count), 0)").first()[0]
    )
    counts = facts.groupBy(*keys).count() if counts is None else counts
    bucket_counts = counts.select(
        *keys,
        ceil(col("count") / (n_facts // (2 * n_tasks(facts)) + 1)).alias("_pieces"),
    )
    hot_keys = broadcast(bucket_counts.filter("_pieces > 1"))

    def add_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        return df.join(hot_keys, keys, "left").selectExpr(
            "* EXCEPT (_pieces)", f"{salt_expr} AS _salt"
        )

    # Spark cannot hash map columns, so rows that contain them are serialized to JSON first.
    hash_input = "to_json(struct(*))" if "map<" in facts.schema.simpleString() else "*"
    facts = add_salt(
        facts,
        f"IF(_pieces IS NULL, 0, pmod(xxhash64({hash_input}, spark_partition_id()), _pieces))",
    )
    lookup = add_salt(lookup, "explode(sequence(0, coalesce(_pieces, 1) - 1))")
    return facts.join(lookup, [*keys, "_salt"], how).drop("_salt")


def skew_aware_join(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Inner or left join that broadcasts the lookup if its row count is small, and otherwise salts hot keys.

    Both sides may be scanned more than once, so they should be materialized.
    """
    if lookup.count() <= MAX_BROADCAST_ROWS:
        return facts.join(broadcast(lookup), list(keys), how)
    return salted_join(facts, lookup, keys, how)


def join_lookup(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join facts to a lookup that was aggregated on the join keys, in a single pass over the facts.

    Adaptive query execution (AQE) splits a skewed partition only if both join sides come directly from
    a shuffle, which an aggregate on the join keys does not. Rebalancing the lookup adds that shuffle.
    Spark then broadcasts the lookup if its runtime size allows, and splits skewed partitions if not.
    """
    return facts.join(lookup.hint("rebalance"), list(keys), how)


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Add a broadcast hint if the lookup's row count is small, to avoid shuffling the fact table.

    A larger lookup is returned unchanged for a shuffle join. The lookup is scanned twice, so it should be
    cheap to compute or materialized; that also lets AQE split the skewed partitions of a shuffle join.
    """
    return broadcast(lookup) if lookup.count() <= MAX_BROADCAST_ROWS else lookup


def force_shuffle_join(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join for exploded rows, whose size Spark would estimate from before the explode."""
    return df.hint("merge")


def repartition_for_compute(df: DataFrame, *columns: str) -> DataFrame:
    """Repartition by ``columns`` into a fixed number of partitions before a compute-heavy step.

    AQE considers only byte size and would coalesce small rows into very few partitions.
    """
    return df.repartition(n_tasks(df), *columns)


def spread(df: DataFrame, *columns: str) -> DataFrame:
    """Repartition a file scan with few splits across all cores before expensive per-row work.

    Rows are hash-partitioned by ``columns``, which should uniquely identify them. A large input already
    has enough splits and is returned unchanged, without a shuffle.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(n_cores, *columns)
        if 2 * df.rdd.getNumPartitions() <= n_cores
        else df
    )
