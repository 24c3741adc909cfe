"""Compare spatial operators with brute-force references on inputs that exercise slow and rare code paths."""

from datetime import date

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import shiftright

from leafline.functions.geometry import KM_PER_DEGREE
from leafline.operators.clusters import site_clusters
from leafline.operators.components import connected_components
from leafline.operators.frost import frost_patches
from leafline.operators.holes import fill_grid_holes
from leafline.operators.neighbours import nearest_sites
from tests.builders import cell_centres
from tests.compare import DuckDbReference, assert_same_rows, collect_sorted_rows


def _make_sites_table(*offset_groups: np.ndarray) -> pa.Table:
    """Build a sites table with shuffled IDs from groups of (north, east) offsets in km from a fixed origin."""
    north_km, east_km = np.concatenate(offset_groups).T
    return pa.table(
        {
            "site_id": np.random.default_rng(0)
            .permutation(len(north_km))
            .astype(np.int32),
            "latitude": (47.99 + north_km / KM_PER_DEGREE).astype(np.float32),
            "longitude": (
                -100.01 + east_km / KM_PER_DEGREE / np.cos(np.radians(48))
            ).astype(np.float32),
            "n_observations": np.arange(len(north_km)),
        }
    )


@pytest.fixture(scope="module")
def crowded_sites() -> pa.Table:
    rng = np.random.default_rng(1)
    diagonal = np.linspace(0, 0.4, 120)[:, None] * [1, 1]
    unit_normal = np.array([1, -1]) / np.sqrt(2)
    return _make_sites_table(
        np.zeros((150, 2)),
        rng.normal(0.3, 0.002, (120, 2)),
        rng.uniform(-40, 40, (80, 2)),
        [[200, 0], [224.9, 0], [250, 0]],
        # A chain of sites spanning several spatial regions.
        np.arange(330)[:, None] * [0.1, 0.97] + [-100, -100],
        # Two pairs of dense parallel lines spaced just beyond the distance threshold. One site links the second pair.
        diagonal + [60, 0],
        diagonal + [60, 0] + 1.01 * unit_normal,
        diagonal + [80, 0],
        diagonal + [80, 0] + 1.01 * unit_normal,
        diagonal[[57]] + [80, 0] + 0.998 * unit_normal,
    )


def test_nearest_sites_handles_dense_sites_and_duplicate_coordinates(
    spark, crowded_sites
):
    expected = DuckDbReference(site_register=crowded_sites).result("nearest_sites")
    assert_same_rows(nearest_sites(spark.createDataFrame(crowded_sites)), expected)


def test_site_clusters_handles_dense_sites_and_long_chains(spark, crowded_sites):
    expected = DuckDbReference(site_register=crowded_sites).result("site_clusters")
    assert {120, 241, 330} <= set(expected["n_sites"].to_pylist())
    assert_same_rows(site_clusters(spark.createDataFrame(crowded_sites)), expected)


def test_connected_components_merge_across_region_levels(spark):
    edges_df = spark.range(199).where("id != 120").selectExpr("id AS a", "id + 1 AS b")
    components_df = connected_components(
        edges_df, lambda node, level: shiftright(node, 2 + 2 * level)
    )
    assert collect_sorted_rows(components_df) == [
        (node, 0 if node <= 120 else 121) for node in range(200)
    ]


@pytest.fixture(scope="module")
def patchy_weather() -> pa.Table:
    """Build three days of weather on a 14x14 grid.

    Includes missing cells, an isolated cell, a serpentine frost patch and a large region of nulls.
    """
    rng = np.random.default_rng(2)
    lat, lon = np.meshgrid(cell_centres(-7, 14), cell_centres(-7, 14), indexing="ij")
    land_mask = rng.random(lat.shape) > 0.03
    land_mask[0, :2], land_mask[1, 0] = (True, False), False
    ppt, tmax, tmin = rng.normal(0, 5, (3, 3, *lat.shape)).astype(np.float32)
    tmin[0] = 1
    tmin[0, ::2], tmin[0, 1::4, -1], tmin[0, 3::4, 0] = -1, -2, 0
    ppt[1, :-1], ppt[1, -1, :-1], ppt[2] = np.nan, np.nan, np.nan
    tmax[rng.random(tmax.shape) < 0.5] = np.nan
    days = [date(1969, 12, 31), date(1970, 1, 1), date(1970, 1, 2)]
    grids_by_var = {"ppt": ppt, "tmax": tmax, "tmin": tmin}
    return pa.concat_tables(
        pa.table(
            {
                "time": [day] * land_mask.sum(),
                "lat": lat[land_mask],
                "lon": lon[land_mask],
            }
            | {
                var: pa.array(grids[i][land_mask], from_pandas=True)
                for var, grids in grids_by_var.items()
            }
        )
        for i, day in enumerate(days)
    )


@pytest.mark.parametrize("block_side", [1, 4, 256])
def test_frost_patches_are_independent_of_block_size(spark, patchy_weather, block_side):
    expected = DuckDbReference(clean_weather=patchy_weather).result("frost_patches")
    assert max(expected["n_cells"].to_pylist()) > 30
    assert_same_rows(
        frost_patches(spark.createDataFrame(patchy_weather), block_side=block_side),
        expected,
    )


@pytest.mark.parametrize(("block_side", "margin"), [(16, 6), (128, 16)])
def test_fill_grid_holes_is_exact_when_fill_rounds_exceed_margin(
    spark, patchy_weather, block_side, margin
):
    expected = DuckDbReference(clean_weather=patchy_weather).result("fill_grid_holes")
    assert max(expected["fill_round"].to_pylist()) > margin
    assert_same_rows(
        fill_grid_holes(spark.createDataFrame(patchy_weather), block_side, margin),
        expected,
    )
