"""Connected-component labelling of frost cells on each day's grid."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor, lit, size, unix_date, when

from leafline.functions.geometry import ROW_STRIDE, block_id, cell_id
from leafline.operators.components import smallest_connected

# One task labels a block for this many days at once: at most 2 million cells with the default block size.
DAYS_PER_GROUP = 32

_PATCH_SCHEMA = (
    "day INT, cell BIGINT, lat DOUBLE, lon DOUBLE, n_cells BIGINT, lowest_tmin FLOAT"
)


def _merge_adjacent_patches(
    pieces: pa.Table, patch_indices: np.ndarray, cells: np.ndarray
) -> tuple[pa.Table, np.ndarray]:
    """Merge partial patches with adjacent ``cells`` on the same day. ``pieces`` must be sorted by day and first cell.

    Returns the merged patches and, for each of ``cells``, the index of the merged patch that contains it.
    """
    day_cell_keys = (
        pieces["day"].to_numpy().astype(np.int64)[patch_indices] << 32
    ) + cells
    endpoints = [
        np.intersect1d(
            day_cell_keys, day_cell_keys + step, assume_unique=True, return_indices=True
        )[1:]
        for step in (1, ROW_STRIDE)
    ]
    src, dst = patch_indices[np.concatenate(endpoints, axis=1)]
    roots, labels = np.unique(
        smallest_connected(len(pieces), src, dst), return_inverse=True
    )
    n_cells = np.zeros(len(roots), np.int64)
    lowest_tmin = np.full(len(roots), np.inf, np.float32)
    np.add.at(n_cells, labels, pieces["n_cells"].to_numpy())
    np.minimum.at(lowest_tmin, labels, pieces["lowest_tmin"].to_numpy())
    merged = pieces.select(["day", "cell", "lat", "lon"]).take(roots)
    return (
        merged.append_column("n_cells", [n_cells]).append_column(
            "lowest_tmin", [lowest_tmin]
        ),
        labels[patch_indices],
    )


def _sort_by_day_and_cell(pieces: pa.Table) -> pa.Table:
    return pieces.sort_by(
        [("day", "ascending"), ("cell", "ascending")]
    ).combine_chunks()


def _label_block(frost_cells: pa.Table, block_side: int) -> pa.Table:
    """Return the patches within one block. ``rim`` lists each patch's cells on the block boundary."""
    frost_cells = _sort_by_day_and_cell(frost_cells)
    cells = frost_cells["cell"].to_numpy()
    patches, patch_indices = _merge_adjacent_patches(
        frost_cells, np.arange(len(frost_cells)), cells
    )
    on_boundary = np.isin(
        np.array(divmod(cells, ROW_STRIDE)) % block_side, (0, block_side - 1)
    ).any(axis=0)
    patch_indices = patch_indices[on_boundary]
    cells = cells[on_boundary]
    order = np.argsort(patch_indices)
    offsets = np.searchsorted(patch_indices[order], np.arange(len(patches) + 1))
    return patches.append_column(
        "rim", pa.ListArray.from_arrays(offsets.astype(np.int32), cells[order])
    )


def _merge_across_blocks(pieces: pa.Table) -> pa.Table:
    pieces = _sort_by_day_and_cell(pieces)
    boundary_cells = pieces["rim"]
    return _merge_adjacent_patches(
        pieces,
        pc.list_parent_indices(boundary_cells).to_numpy(),
        pc.list_flatten(boundary_cells).to_numpy(),
    )[0]


def frost_patches(
    weather: DataFrame, frost_threshold: float = 0.0, block_side: int = 256
) -> DataFrame:
    """Find each day's patches of edge-connected 4km cells with ``tmin`` at or below ``frost_threshold``.

    A patch is located at its southernmost, then westernmost, cell. Patches are first labelled within
    square blocks, then those that touch a block boundary are merged using only their boundary cells.
    Even a continent-wide frost therefore takes just two shuffles, and its merge step processes
    only one cell in 64.
    """
    frost_cells = weather.filter(col("tmin") <= frost_threshold).select(
        unix_date("time").alias("day"),
        cell_id("lat", "lon").alias("cell"),
        "lat",
        "lon",
        lit(1).cast("bigint").alias("n_cells"),
        col("tmin").alias("lowest_tmin"),
    )
    block = block_id("cell", block_side)
    period = floor(col("day") / DAYS_PER_GROUP)
    block_patches = (
        frost_cells.withColumns({"block": block, "period": period})
        .groupBy("block", "period")
        .applyInArrow(
            lambda cells: _label_block(cells, block_side),
            f"{_PATCH_SCHEMA}, rim ARRAY<BIGINT>",
        )
    )
    # Patches with no boundary cells are complete. They pass through grouped by block instead of by day.
    is_complete = size("rim") == 0
    return (
        block_patches.withColumn("block", when(is_complete, block))
        .withColumn("period", when(is_complete, period).otherwise(col("day")))
        .groupBy("block", "period")
        .applyInArrow(_merge_across_blocks, _PATCH_SCHEMA)
        .selectExpr(
            "date_from_unix_date(day) AS time", "lat", "lon", "n_cells", "lowest_tmin"
        )
    )
