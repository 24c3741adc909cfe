"""Leading empirical orthogonal functions (EOFs) of temperature anomalies, computed by block Lanczos iteration.

The anomaly matrix has one row per date and one column per cell, and only the cell dimension grows with the map. It
therefore stays on the executors, stored as one time series per cell, and the iteration runs over the date dimension.
Each pass multiplies a block of vectors by the matrix times its transpose. The driver holds only those vectors, whose
length is the number of dates.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    expr,
    lit,
    month,
    struct,
    unix_date,
)

from leafline.functions.thermal import daily_mean, has_temperatures
from leafline.operators.skew import repartition_for_compute
from leafline.operators.weather import CELL_KEY
from leafline.storage.scratch import materialize

# Extra vectors per block beyond the requested patterns, so that close eigenvalues separate in few passes.
OVERSAMPLING_VECTORS = 29

# Convergence tolerance on a pattern's residual relative to its variance, and the singular value below which it is dropped.
TOLERANCE, MIN_SINGULAR_VALUE = 1e-5, 1e-3

# Each task converts series to dense matrices in chunks of about this many values.
_MAX_DENSE_VALUES = 1 << 22


@dataclass(frozen=True)
class WeatherPatterns:
    """EOF results for each ``pattern``: ``loadings`` by cell (with ``variance_share``) and ``strengths`` by date."""

    loadings: DataFrame
    strengths: DataFrame


def _build_anomaly_series(weather: DataFrame) -> DataFrame:
    """Collect each cell's observed ``days`` and their temperature anomalies (``departs``) from the calendar-month mean."""
    daily_means = repartition_for_compute(
        weather.filter(has_temperatures()).select(
            *CELL_KEY, "time", daily_mean().alias("mean")
        ),
        *CELL_KEY
    )
    anomaly = col("mean") - avg("mean").over(
        Window.partitionBy(*CELL_KEY, month("time"))
    )
    anomalies = daily_means.select(
        *CELL_KEY,
        struct(unix_date("time").alias("days"), anomaly.alias("departs")).alias("day")
    )
    return (
        anomalies.groupBy(*CELL_KEY)
        .agg(collect_list("day").alias("all"))
        .select(*CELL_KEY, "all.days", "all.departs")
    )


def _iter_dense_batches(
    batches: Iterator[pa.RecordBatch], days: np.ndarray
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield chunks of cells with their dense anomaly matrix over all ``days``, filling missing values with 0."""
    chunk_size = _MAX_DENSE_VALUES // (len(days) + 1) + 1
    for cells in (
        batch[offset : offset + chunk_size]
        for batch in batches
        for offset in range(0, len(batch), chunk_size)
    ):
        matrix = np.zeros((len(cells), len(days)))
        row_indices = np.repeat(range(len(cells)), cells["days"].value_lengths())
        matrix[row_indices, np.searchsorted(days, cells["days"].flatten())] = cells[
            "departs"
        ].flatten()
        yield cells, matrix


def _partial_covariance_product(
    days: np.ndarray, block: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    product = sum(
        (
            matrix.T @ (matrix @ block)
            for _, matrix in _iter_dense_batches(batches, days)
        ),
        np.zeros_like(block),
    )
    yield pa.record_batch({"place": np.arange(product.size), "value": product.ravel()})


def _multiply_by_covariance(
    series: DataFrame, days: np.ndarray, block: np.ndarray
) -> np.ndarray:
    """Multiply the date-by-date covariance matrix, summed over all cells, by ``block``."""
    partial_products = series.mapInArrow(
        partial(_partial_covariance_product, days, block), "place BIGINT, value DOUBLE"
    )
    total = (
        partial_products.groupBy("place")
        .agg(F.sum("value").alias("value"))
        .toArrow()
        .sort_by("place")
    )
    return total["value"].to_numpy().reshape(block.shape)


def _compute_top_eigenvectors(
    series: DataFrame, days: np.ndarray, n_patterns: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the leading covariance eigenvectors divided by their singular values, and their products with the covariance."""
    basis = products = weights = strengths = np.empty((len(days), 0))
    block = np.random.default_rng(0).normal(
        size=(len(days), n_patterns + OVERSAMPLING_VECTORS)
    )
    while basis.shape[1] < len(days):
        new_vectors = np.linalg.qr(np.hstack([basis, block]))[0][:, basis.shape[1] :]
        block = _multiply_by_covariance(series, days, new_vectors)
        basis, products = np.hstack([basis, new_vectors]), np.hstack([products, block])
        eigvals, eigvecs = (
            array[..., ::-1][..., :n_patterns]
            for array in np.linalg.eigh(basis.T @ products)
        )
        above_cutoff = eigvals > MIN_SINGULAR_VALUE**2
        weights, strengths = (
            vectors @ eigvecs[:, above_cutoff] / np.sqrt(eigvals[above_cutoff])
            for vectors in (basis, products)
        )
        residuals = np.linalg.norm(
            products @ eigvecs - basis @ eigvecs * eigvals, axis=0
        )
        if (residuals <= TOLERANCE * np.maximum(eigvals, 1e-8 * eigvals[0])).all():
            break
    return weights, strengths


def _compute_loadings(
    days: np.ndarray, weights: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for cells, matrix in _iter_dense_batches(batches, days):
        for pattern_id, loadings in enumerate((matrix @ weights).T, 1):
            columns = {
                "pattern": np.full(len(cells), pattern_id, np.int32),
                "lat": cells["lat"],
                "lon": cells["lon"],
            }
            yield pa.record_batch(columns | {"loading": loadings})


def compute_weather_patterns(
    weather: DataFrame, n_patterns: int = 3
) -> WeatherPatterns:
    """Compute the leading right singular vectors of the temperature anomalies, numbered from 1.

    An anomaly is a day's mean temperature minus the cell's average for that calendar month, or 0 if either
    temperature is missing. Patterns are orthonormal, with signs chosen so that their loadings sum to at least 0. A date's
    ``strength`` is the dot product of its anomalies and the loadings. Low-rank input yields fewer patterns.
    """
    spark = weather.sparkSession
    series = materialize(_build_anomaly_series(weather))
    by_day = series.selectExpr("inline(arrays_zip(days, departs))").groupBy("days")
    daily_totals = (
        by_day.agg(expr("sum(departs)"), expr("sum(departs * departs)"))
        .toArrow()
        .sort_by("days")
    )
    days, sums, sums_of_squares = (column.to_numpy() for column in daily_totals.columns)

    weights, strengths = _compute_top_eigenvectors(series, days, n_patterns)
    signs = np.where(sums @ weights < 0, -1, 1)
    loadings = series.mapInArrow(
        partial(_compute_loadings, days, weights * signs),
        "pattern INT, lat DOUBLE, lon DOUBLE, loading DOUBLE",
    )
    variance_shares = lit(
        [float(column @ column / sums_of_squares.sum()) for column in strengths.T]
    ).cast("ARRAY<DOUBLE>")
    date_indices, pattern_indices = np.indices(strengths.shape, np.int32).reshape(2, -1)
    dates = pa.array(days[date_indices], pa.date32())
    by_date = pa.table(
        {
            "pattern": pattern_indices + 1,
            "time": dates,
            "strength": (strengths * signs).ravel(),
        }
    )
    return WeatherPatterns(
        loadings.withColumn("variance_share", variance_shares[col("pattern") - 1]),
        spark.createDataFrame(by_date),
    )
