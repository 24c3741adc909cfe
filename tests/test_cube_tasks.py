"""Each task unpacks a bounded number of grid values, regardless of compression ratio."""

from datetime import date, timedelta

import numpy as np
from pyspark.sql.functions import spark_partition_id

from leafline.operators import cube
from leafline.operators.grid_index import index_weather
from tests import builders as build
from tests.compare import collect_sorted_rows


def test_highly_compressible_grids_are_split_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(cube, "TASK_VALUES", 1000)
    grids = [
        build.make_grid_file(date(2020, 1, 1) + timedelta(k), "ppt", np.zeros((10, 10)))
        for k in range(400)
    ]
    cells = cube.build_all_variables_cube(
        index_weather(build.make_df(spark, "grid_files", grids))
    )
    partition_sizes = [
        n
        for (n,) in collect_sorted_rows(
            cells.groupBy(spark_partition_id()).count(), "count"
        )
    ]
    assert sum(partition_sizes) == 40_000 and max(partition_sizes) < 2500
