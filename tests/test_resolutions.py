"""Resolution comparison unpacks only grids that have a counterpart at the other resolution."""

from datetime import date, datetime

from leafline.operators import cube
from leafline.operators.grid_index import index_weather
from tests import builders as build
from tests.compare import collect_sorted_rows


def test_unpacks_only_coarse_grids_near_fine_grid(spark, monkeypatch):
    day = date(2020, 3, 5)
    coarse = [
        build.make_grid_file(
            day, "ppt", k, lon=build.cell_centres(-2401 + k, 1), tile=f"t{k}"
        )
        for k in (0, 1, 50, 100)
    ]
    revised = coarse[0] | {
        "path": "revised",
        "landed_at": datetime(2024, 1, 1),
        "band1": [9.0],
    }
    # The fine grid belongs to another tile and spans two coarse grids and two spatial buckets.
    axes = build.cell_centres(4860, 1, 120), build.cell_centres(-12002, 4, 120)
    fine = build.make_grid_file(
        day, "ppt", [1, 2, 3, 5], *axes, tile="fine", resolution="800m"
    )
    original_to_cells, unpacked = cube.to_cells, []
    monkeypatch.setattr(
        cube,
        "to_cells",
        lambda grids, bands: unpacked.append(grids) or original_to_cells(grids, bands),
    )

    comparison = cube.compare_resolutions(
        index_weather(build.make_df(spark, "grid_files", [*coarse, revised, fine]))
    )
    assert collect_sorted_rows(comparison, "coarse_value", "n_fine", "fine_mean") == [
        (1, 2, 4),
        (9, 2, 1.5),
    ]
    assert sum(grids.count() for grids in unpacked) == 3
