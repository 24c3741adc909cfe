"""Detect change points in the validation failure rates of each tile's feed using PELT (Killick et al., 2012)."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr, to_date

from leafline.operators import cleaning
from leafline.operators.skew import repartition_for_compute

# Segmentations whose costs differ by no more than this are tied.
TIE_TOLERANCE = 1e-9


def _deviance(n_records: np.ndarray, n_failed: np.ndarray) -> np.ndarray:
    """Return each segment's negative log-likelihood at its own failure rate. Numerically stable for rare outcomes."""
    n_rare = np.minimum(n_failed, n_records - n_failed)
    return -n_rare * np.log(np.maximum(n_rare, 1) / n_records) - (
        n_records - n_rare
    ) * np.log1p(-n_rare / n_records)


def find_segment_bounds(n_records: np.ndarray, n_failed: np.ndarray) -> list[int]:
    """Return the segment bounds, from 0 to the number of days, that minimise deviance plus ``ln(days)`` per segment.

    Ties go to the fewest segments, then to the earliest change point, which is why the search runs backwards.
    A candidate end that is suboptimal even without its penalty stays so for every earlier start, and is pruned.
    """
    n_days = len(n_records)
    penalty = np.log(len(n_records))
    records, failures = (
        np.append(0, np.cumsum(counts)) for counts in (n_records, n_failed)
    )
    min_cost = np.zeros(n_days + 1)
    n_segments = np.zeros(n_days + 1, int)
    next_bound = np.zeros(n_days, int)
    ends = np.array([n_days])
    for start in reversed(range(n_days)):
        costs = (
            penalty
            + _deviance(
                records[ends] - records[start], failures[ends] - failures[start]
            )
            + min_cost[ends]
        )
        min_cost[start] = costs.min()
        best_ends = ends[costs <= min_cost[start] + TIE_TOLERANCE]
        next_bound[start] = best_ends[n_segments[best_ends].argmin()]
        n_segments[start] = n_segments[next_bound[start]] + 1
        ends = np.append(
            start, ends[costs - penalty <= min_cost[start] + TIE_TOLERANCE]
        )
    bounds = [0]
    while bounds[-1] < n_days:
        bounds.append(int(next_bound[bounds[-1]]))
    return bounds


def _find_bounds_batch(n_records: pa.Array, n_failed: pa.Array) -> pa.Array:
    series = zip(
        n_records.to_numpy(zero_copy_only=False),
        n_failed.to_numpy(zero_copy_only=False),
        strict=True,
    )
    return pa.array(
        [find_segment_bounds(*counts) for counts in series], pa.list_(pa.int32())
    )


def feed_change_points(records: DataFrame) -> DataFrame:
    """Segment landing dates into periods with a stable failure ``rate``, per tile and validation rule.

    Every raw record, including duplicates, counts towards each rule it fails. ``previous_rate`` is the prior period's
    rate. Records are pre-aggregated by tile and day, so even the largest tile's series has at most one entry per day.
    """
    validated = cleaning.validate_records(records).withColumn(
        "date", to_date("landed_at")
    )
    daily = cleaning.count_rule_failures(validated, ["tile", "date"]).selectExpr(
        "*", "posexplode(failures) AS (bit, k)"
    )
    series = (
        repartition_for_compute(daily, "tile", "bit")
        .groupBy("tile", "bit")
        .agg(expr("sort_array(collect_list(struct(date, n_records AS n, k))) AS days"))
        .withColumn(
            "bounds", arrow_udf(_find_bounds_batch, "ARRAY<INT>")("days.n", "days.k")
        )
    )
    periods_expr = """
        transform(
            transform(sequence(1, size(bounds) - 1), i -> slice(days, bounds[i - 1] + 1, bounds[i] - bounds[i - 1])),
            period -> struct(
                array_min(period.date) AS start_date,
                array_max(period.date) AS end_date,
                aggregate(period.n, 0L, (total, n) -> total + n) AS n_records,
                aggregate(period.k, 0L, (total, k) -> total + k) AS n_failed))"""
    return (
        series.selectExpr("tile", "bit + 1 AS rule", f"{periods_expr} AS periods")
        .selectExpr("*", "posexplode(periods) AS (number, period)")
        .selectExpr(
            "tile",
            "rule",
            "period.*",
            "period.n_failed / period.n_records AS rate",
            "get(periods, number - 1).n_failed / get(periods, number - 1).n_records AS previous_rate",
        )
    )
