"""Exact median of continuous values without collecting an entire group in one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, floor

from leafline.operators.skew import skew_aware_join
from leafline.storage.scratch import materialize

# True if a range of _n sorted values, preceded by _before values, includes a median rank.
_CONTAINS_MEDIAN = "_before <= _total DIV 2 AND _before + _n >= (_total + 1) DIV 2"


def exact_median(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    weight_col: str,
    bucket_width: float,
) -> DataFrame:
    """Compute the weighted ``median`` of ``value_col`` per key, averaging the middle two values for even counts.

    ``weight_col`` holds frequency weights. A histogram locates the one or two buckets containing the median,
    and only their distinct values are sorted. ``bucket_width`` only affects performance; it should split the
    value range into a few thousand buckets. ``df`` is scanned more than once, and its keys must not be null.
    """
    bucket_key = (*keys, "_bucket")
    bucketed_values = df.filter(col(value_col).isNotNull()).select(
        *keys,
        value_col,
        weight_col,
        floor(col(value_col) / bucket_width).alias("_bucket")
    )
    bucket_window = Window.partitionBy(*keys).orderBy("_bucket")
    median_buckets = (
        bucketed_values.groupBy(*bucket_key)
        .agg(F.sum(weight_col).alias("_n"))
        .withColumn("_before", F.sum("_n").over(bucket_window) - col("_n"))
        .withColumn("_total", F.sum("_n").over(Window.partitionBy(*keys)))
        .filter(_CONTAINS_MEDIAN)
        .drop("_n")
    )
    value_window = Window.partitionBy(*bucket_key).orderBy(value_col)
    return (
        skew_aware_join(bucketed_values, materialize(median_buckets), bucket_key)
        .groupBy(*bucket_key, value_col)
        .agg(
            F.sum(weight_col).alias("_n"),
            expr("min(_before) AS _before"),
            expr("min(_total) AS _total"),
        )
        .withColumn(
            "_before", col("_before") + F.sum("_n").over(value_window) - col("_n")
        )
        .filter(_CONTAINS_MEDIAN)
        .groupBy(*keys)
        .agg(avg(value_col).alias("median"))
    )
