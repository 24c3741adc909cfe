"""Estimate phenophase onset distributions from interval-censored observations.

The first positive observation lags the true onset by up to the time between two visits, and a plant whose
monitoring ended too early has none at all (right censoring). Averages of first positive dates are therefore
biased by visit patterns. Each onset is only known to lie in an interval, and Turnbull's estimator (1976)
gives the maximum-likelihood distribution of onset days for those intervals.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from leafline.operators.phenology import compute_onset_intervals
from leafline.operators.skew import repartition_for_compute
from leafline.schemas import SPECIES_PHENOPHASE_KEY

PERCENTS = (10, 50, 90)

# Sentinel for an onset that occurs after the end of the year, or never.
RIGHT_CENSORED_DAY = 367

# Convergence tolerance: the estimate's log-likelihood per plant is within this of the maximum.
TOLERANCE = 1e-4


def estimate_onset_distribution(
    left: np.ndarray, right: np.ndarray, n: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return onset days and their probabilities, given ``n`` plants with an onset in each interval ``(left, right]``.

    Only Turnbull intervals (a left endpoint directly followed by a right endpoint) can carry probability mass.
    Days within one are indistinguishable, so it is represented by its midpoint, or by infinity if right-censored.
    """
    ends, starts = np.unique(right), np.unique(left)
    starts, first_indices = np.unique(
        starts[np.searchsorted(starts, ends) - 1], return_index=True
    )
    ends = ends[first_indices]
    low = np.searchsorted(starts, left)
    high = np.searchsorted(ends, right, side="right")
    probs = np.full(len(ends), 1 / len(ends))
    size = len(ends) + 1
    while True:
        cdf = np.concatenate([[0], probs.cumsum()])
        weights = n / n.sum() / (cdf[high] - cdf[low])
        gradient = (
            np.bincount(low, weights, size) - np.bincount(high, weights, size)
        ).cumsum()[:-1]
        if gradient.max() <= 1 + TOLERANCE:
            return (
                np.where(ends < RIGHT_CENSORED_DAY, (starts + 1 + ends) / 2, np.inf),
                probs,
            )
        probs *= gradient


def _add_quantiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        quantiles = []
        for intervals in batch["intervals"]:
            days, probs = estimate_onset_distribution(
                *(column.to_numpy() for column in intervals.values.flatten())
            )
            quantiles.append(
                days[np.searchsorted(probs.cumsum(), np.array(PERCENTS) / 100 - 1e-9)]
            )
        yield batch.drop_columns("intervals").append_column(
            "doy", pa.array(quantiles, pa.list_(pa.float64()))
        )


def onset_distribution(observations: DataFrame) -> DataFrame:
    """Estimate the 10th, 50th and 90th percentile onset days per species, phenophase and year.

    A percentile is null if too many plants are right-censored for the distribution to reach it.
    Plants are pre-aggregated by interval, so group size is bounded by the number of day pairs in a year.
    """
    group_cols = (*SPECIES_PHENOPHASE_KEY, "year")
    by_interval = compute_onset_intervals(observations).groupBy(
        *group_cols,
        expr("coalesce(dayofyear(prior_no_date), 0) AS after"),
        expr(f"coalesce(onset_doy, {RIGHT_CENSORED_DAY}) AS by"),
    )
    yearly = (
        repartition_for_compute(by_interval.agg(expr("count(*) AS n")), *group_cols)
        .groupBy(*group_cols)
        .agg(
            expr("sum(n) AS n_plants"),
            expr(f"sum(IF(by < {RIGHT_CENSORED_DAY}, n, 0)) AS n_onsets"),
            expr("sort_array(collect_list(struct(after, by, n))) AS intervals"),
        )
    )
    schema = (
        yearly.drop("intervals")
        .withColumn("doy", lit(None).cast("array<double>"))
        .schema
    )
    quantile_exprs = [
        f"nullif(doy[{i}], double('inf')) AS doy_p{percent}"
        for i, percent in enumerate(PERCENTS)
    ]
    return yearly.mapInArrow(_add_quantiles, schema).selectExpr(
        *group_cols, "n_plants", "n_onsets", *quantile_exprs
    )
