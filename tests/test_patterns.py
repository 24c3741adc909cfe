"""Weather patterns match a singular value decomposition of the full anomaly matrix."""

from datetime import date

import numpy as np
import pytest

from leafline.queries.models import weather_patterns
from leafline.storage.table import Table
from tests import builders as build
from tests.compare import collect_sorted_rows

ANOMALIES_SQL = """
    SELECT time, lat, lon, mean - avg(mean) OVER (PARTITION BY lat, lon, month(time)) AS anomaly
    FROM weather_days WHERE mean IS NOT NULL"""


def test_patterns_match_leading_singular_vectors(spark, sql, tmp_path):
    anomalies = sql.query(ANOMALIES_SQL, "weather_days").to_pandas()
    matrix = anomalies.pivot_table(
        "anomaly", "time", ["lat", "lon"], fill_value=0
    ).to_numpy()
    result = weather_patterns(spark, sql.data_dir, str(tmp_path)).toArrow().to_pandas()
    loadings = result.pivot_table("loading", ["lat", "lon"], "pattern").to_numpy()
    stored_strengths = Table(spark, tmp_path / "strengths").read().toArrow().to_pandas()
    strengths = stored_strengths.pivot_table("strength", "time", "pattern").to_numpy()

    variances = np.linalg.svd(matrix, compute_uv=False) ** 2
    assert loadings.T @ loadings == pytest.approx(np.eye(3), abs=1e-9)
    assert (loadings.sum(axis=0) >= 0).all()
    assert strengths == pytest.approx(matrix @ loadings, abs=1e-8)
    assert (strengths**2).sum(axis=0) == pytest.approx(variances[:3], rel=1e-6)
    assert result.groupby("pattern").variance_share.max().to_numpy() == pytest.approx(
        variances[:3] / variances.sum()
    )


@pytest.mark.parametrize(
    "n_days, expected", [(0, []), (1, []), (2, [(1, 0.6, 1), (1, 0.8, 1)])]
)
def test_low_rank_input_returns_fewer_patterns(spark, tmp_path, n_days, expected):
    grids = [
        build.make_grid_file(date(2020, 3, 1 + k), var, [6 * k, 8 * k])
        for k in range(n_days)
        for var in ("tmax", "tmin")
    ]
    result = weather_patterns(
        spark, build.write_landing_tables(tmp_path, grid_files=grids)
    )
    assert collect_sorted_rows(result, "pattern", "loading", "variance_share") == [
        pytest.approx(row) for row in expected
    ]
