"""Spatial outlier detection for temperatures that are in range but inconsistent with all neighbouring cells."""

import itertools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, when

from leafline.functions.geometry import ROW_STRIDE, blocks_within, cell_id
from leafline.operators.skew import repartition_for_compute
from leafline.schemas import CUBE_KEY

# Side length of a block, in cells. A task holds one variable's full time series for a block and its one-cell halo.
BLOCK_SIDE = 16

_EXCESS_SCHEMA = """time DATE, lat DOUBLE, lon DOUBLE, var STRING, value FLOAT,
    n_neighbours BIGINT, min_excess DOUBLE, max_excess DOUBLE"""


def _row_medians(values: np.ndarray) -> np.ndarray:
    """Return the median of each row, ignoring NaNs. An all-NaN row yields NaN."""
    sorted_values = np.sort(values, axis=1)
    n_valid = np.isfinite(values).sum(axis=1, keepdims=True)
    return (
        np.take_along_axis(sorted_values, (n_valid - 1) // 2, 1)
        + np.take_along_axis(sorted_values, n_valid // 2, 1)
    ) / 2


def _compute_block_excesses(rows: pa.Table) -> pa.Table:
    cells, cell_idx = np.unique(rows["cell"].to_numpy(), return_inverse=True)
    dates, date_idx = np.unique(rows["time"].to_numpy(), return_inverse=True)
    series = np.full((len(cells), len(dates)), np.nan)
    series[cell_idx, date_idx] = rows["value"].to_numpy()
    n_neighbours, (min_excess, max_excess) = np.zeros(series.shape, np.int64), np.full(
        (2, *series.shape), np.nan
    )
    for offset in {
        north * ROW_STRIDE + east
        for north, east in itertools.product((-1, 0, 1), repeat=2)
    } - {0}:
        _, centre_idx, neighbour_idx = np.intersect1d(
            cells + offset, cells, assume_unique=True, return_indices=True
        )
        excess = series[centre_idx] - series[neighbour_idx]
        excess -= _row_medians(excess)
        n_neighbours[centre_idx] += np.isfinite(excess)
        min_excess[centre_idx], max_excess[centre_idx] = np.fmin(
            min_excess[centre_idx], excess
        ), np.fmax(max_excess[centre_idx], excess)

    north, east = np.divmod(cells - rows["block"][0].as_py(), ROW_STRIDE)
    in_block = ((north >= 0) & (north < BLOCK_SIDE) & (east < BLOCK_SIDE))[cell_idx]
    stats = {
        "n_neighbours": n_neighbours,
        "min_excess": min_excess,
        "max_excess": max_excess,
    }
    stats = {
        name: pa.array(values[cell_idx, date_idx], from_pandas=True)
        for name, values in stats.items()
    }
    return pa.table(
        {name: rows[name] for name in (*CUBE_KEY, "var", "value")} | stats
    ).filter(in_block)


def flag_spikes(
    weather: DataFrame, tolerance: float = 3.0, min_neighbours: int = 3
) -> DataFrame:
    """Return one row per cleaned ``tmax`` and ``tmin`` value, with a ``status`` based on its eight neighbouring cells.

    A value's excess over a neighbour is their difference that day, minus the median of that difference over
    all days, so a consistently warmer cell is not flagged. A value is a ``spike`` if its excess is above
    ``tolerance`` for every neighbour, or below ``-tolerance`` for every neighbour. With fewer than
    ``min_neighbours`` neighbours it is ``unjudged``, and otherwise ``ok``.
    """
    values = weather.unpivot(list(CUBE_KEY), ["tmax", "tmin"], "var", "value").where(
        "value IS NOT NULL"
    )
    values = values.withColumn("cell", cell_id("lat", "lon"))
    blocks = repartition_for_compute(
        values.withColumn("block", explode(blocks_within("cell", BLOCK_SIDE, 1))),
        "block",
        "var",
    )
    status = when(col("n_neighbours") < min_neighbours, "unjudged")
    status = status.when(
        (col("min_excess") > tolerance) | (col("max_excess") < -tolerance), "spike"
    )
    excesses = blocks.groupBy("block", "var").applyInArrow(
        _compute_block_excesses, _EXCESS_SCHEMA
    )
    return excesses.withColumn("status", status.otherwise("ok"))
