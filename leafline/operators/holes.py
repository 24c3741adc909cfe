"""Iterative imputation of missing values (holes) in daily grids from neighbouring cells."""

import itertools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, explode, floor, unix_date, when

from leafline.functions.geometry import ROW_STRIDE, blocks_within, cell_id
from leafline.operators.skew import broadcast_if_small
from leafline.operators.weather import get_land_cells
from leafline.schemas import VARIABLES
from leafline.storage.scratch import materialize

# Days of one block that a task processes at once: at most 820,000 rows with the default block size.
DAYS_PER_GROUP = 32

_FILLED_SCHEMA = (
    "day INT, lat DOUBLE, lon DOUBLE, var STRING, value DOUBLE, fill_round INT"
)


def _fill_from_neighbours(
    values: np.ndarray, neighbours: np.ndarray, max_rounds: int
) -> np.ndarray:
    """Fill NaNs in ``values`` (cells by layers) in place and return each entry's fill round, or 0 if not filled.

    The last row is a sentinel for absent neighbours and stays NaN.
    """
    fill_rounds = np.zeros(values.shape, np.int32)
    cell_idx, layer_idx = np.nonzero(np.isnan(values[:-1]))
    for fill_round in range(1, max_rounds + 1):
        neighbour_values = values[neighbours[cell_idx], layer_idx[:, None]]
        n_known = (~np.isnan(neighbour_values)).sum(axis=1)
        fillable = n_known > 0
        if not fillable.any():
            break
        values[cell_idx[fillable], layer_idx[fillable]] = (
            np.nansum(neighbour_values[fillable], axis=1) / n_known[fillable]
        )
        fill_rounds[cell_idx[fillable], layer_idx[fillable]] = fill_round
        cell_idx = cell_idx[~fillable]
        layer_idx = layer_idx[~fillable]
    return fill_rounds


def _fill_block(
    block_id: int, known: pa.Table, land: pa.Table, block_size: int, margin: int
) -> pa.Table:
    """Return the values imputed in one block in ``margin`` rounds, given the padded block's values and land cells."""
    land = land.sort_by("cell")
    cell_ids = land["cell"].to_numpy()
    adjacent_ids = cell_ids[:, None] + np.array([-ROW_STRIDE, -1, 1, ROW_STRIDE])
    neighbours = np.where(
        np.isin(adjacent_ids, cell_ids),
        np.searchsorted(cell_ids, adjacent_ids),
        len(cell_ids),
    )

    days, row_day_idx = np.unique(known["day"].to_numpy(), return_inverse=True)
    values = np.full((len(cell_ids) + 1, len(days), len(VARIABLES)), np.nan)
    row_cell_idx = np.searchsorted(cell_ids, known["cell"].to_numpy())
    for var_idx, var in enumerate(VARIABLES):
        column = known[var].to_numpy()
        has_value = ~np.isnan(column)
        values[row_cell_idx[has_value], row_day_idx[has_value], var_idx] = column[
            has_value
        ]

    fill_rounds = _fill_from_neighbours(
        values.reshape(len(values), -1), neighbours, margin
    ).reshape(values.shape)
    offsets = np.array(divmod(cell_ids, ROW_STRIDE)).T - divmod(block_id, ROW_STRIDE)
    fill_rounds[:-1][((offsets < 0) | (offsets >= block_size)).any(axis=1)] = 0
    cell_idx, day_idx, var = filled_idx = np.nonzero(fill_rounds)
    return pa.table(
        {
            "day": days[day_idx],
            "lat": land["lat"].take(cell_idx),
            "lon": land["lon"].take(cell_idx),
            "var": pa.array(VARIABLES).take(var),
            "value": values[filled_idx],
            "fill_round": fill_rounds[filled_idx],
        }
    )


def _fill_blocks(
    known: DataFrame, land: DataFrame, block_size: int, margin: int
) -> DataFrame:
    """Run ``margin`` fill rounds per block of ``known``. Both inputs repeat a cell for each padded block it is in."""

    def fill_group(
        key: tuple[pa.Scalar, ...], values: pa.Table, cells: pa.Table
    ) -> pa.Table:
        return _fill_block(key[0].as_py(), values, cells, block_size, margin)

    group_key = ["block", "period"]
    known = known.withColumn("period", floor(col("day") / DAYS_PER_GROUP))
    # toDF assigns new expression IDs, avoiding ambiguous column references in the cogroup.
    group_land = (
        known.select(*group_key).distinct().toDF(*group_key).join(land, "block")
    )
    return (
        known.groupBy(*group_key)
        .cogroup(group_land.groupBy(*group_key))
        .applyInArrow(fill_group, _FILLED_SCHEMA)
    )


def fill_grid_holes(
    weather: DataFrame, block_size: int = 128, margin: int = 16
) -> DataFrame:
    """Impute missing land cell values from their four neighbours, per day and variable.

    Each round fills every missing value adjacent to a known one with the mean of its known neighbours,
    until no more can be filled. Returns one row per imputed value, with its round in ``fill_round``.

    Values propagate one cell per round, so a block padded by ``margin`` cells can run that many rounds
    independently with exact results. One pass is nearly always enough. Larger holes take additional
    passes, each limited to the days and blocks where the last round still filled values.
    """
    cell = cell_id("lat", "lon").alias("cell")
    blocks = explode(blocks_within("cell", block_size, margin))
    land = get_land_cells(weather).select("*", cell).withColumn("block", blocks)
    measured = weather.select(unix_date("time").alias("day"), cell, *VARIABLES)
    filled = newly_filled = materialize(
        _fill_blocks(measured.withColumn("block", blocks), land, block_size, margin)
    )

    for completed_rounds in itertools.count(margin, margin):
        frontier = newly_filled.filter(col("fill_round") == margin).select("day", cell)
        if frontier.isEmpty():
            return filled.selectExpr(
                "date_from_unix_date(day) AS time",
                "lat",
                "lon",
                "var",
                "value",
                "fill_round",
            )
        active_blocks = materialize(
            frontier.withColumn("block", blocks).select("day", "block").distinct()
        )
        if completed_rounds == margin:
            # Safe to broadcast: at most one row per calendar day.
            measured = materialize(
                measured.join(
                    broadcast(active_blocks.select("day").distinct()),
                    "day",
                    "left_semi",
                )
            )
            land = materialize(land)
        imputed = filled.select(
            "day", cell, *(when(col("var") == var, col("value")) for var in VARIABLES)
        )
        known = measured.union(imputed).withColumn("block", blocks)
        known = known.join(
            broadcast_if_small(active_blocks), ["day", "block"], "left_semi"
        )
        newly_filled = materialize(_fill_blocks(known, land, block_size, margin))
        filled = filled.union(
            newly_filled.withColumn("fill_round", col("fill_round") + completed_rounds)
        )
