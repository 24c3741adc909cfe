"""Kriging must not route data that scales with map size through the driver."""

from leafline.functions.geometry import ROW_STRIDE, cell_centre
from leafline.models import kriging
from leafline.storage.scratch import materialize
from tests.effort import get_query_plan


def test_neighbour_cell_join_is_not_broadcast(spark):
    cells = spark.range(100).selectExpr(
        *(
            "371L AS phenophase_id",
            "2021 AS year",
            "2L AS n",
            "sin(id) AS residual",
            "1D AS variance",
        ),
        f"3000 * {ROW_STRIDE} + 2000 + id AS cell",
    )
    plan = get_query_plan(
        kriging.fit_covariance(materialize(cells.withColumns(cell_centre("cell"))))
    )
    [cell_join] = [
        line for line in plan.splitlines() if "Join" in line and "cell#" in line
    ]
    assert "SortMergeJoin" in cell_join
