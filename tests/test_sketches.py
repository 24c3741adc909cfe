"""Sketch estimates stay within their stated error bounds, and the exact median matches NumPy."""

import numpy as np
import pyarrow as pa

from leafline.operators import profiling
from leafline.operators.quantiles import exact_median
from leafline.queries import observations, weather
from leafline.schemas import RECORD_FIELDS
from tests.compare import collect_sorted_rows


def test_weather_quantiles(spark, sql):
    groups = sql.query(
        """
        SELECT floor(lat)::INT AS lat_band, month(time) AS month, var, list(value) AS all_values
        FROM clean_weather UNPIVOT (value FOR var IN (ppt, tmax, tmin)) GROUP BY ALL""",
        "clean_weather",
    ).to_pylist()
    values_by_group = {
        (g["lat_band"], g["month"], g["var"]): np.array(g["all_values"]) for g in groups
    }
    rows = collect_sorted_rows(weather.approx_weather_quantiles(spark, sql.data_dir))
    assert [row[:4] for row in rows] == [
        (*group, p) for group in sorted(values_by_group) for p in (1, 10, 50, 90, 99)
    ]
    for *group, percent, n_values, value in rows:
        group_values = values_by_group[tuple(group)]
        assert n_values == len(group_values) and value in group_values
        assert (
            (group_values < value).mean() - 0.005
            <= percent / 100
            <= (group_values <= value).mean() + 0.005
        )


def _assert_frequent_values(
    actual: list[tuple], exact_counts: dict[tuple, int], n_rows: int
) -> None:
    estimates = {(field, value): n for field, value, n in actual}
    assert {
        item for item, n in exact_counts.items() if n >= 0.001 * n_rows
    } <= estimates.keys()
    for item, estimate in estimates.items():
        assert (
            exact_counts[item] >= 0.0005 * n_rows >= abs(estimate - exact_counts[item])
        )


def test_frequent_values(spark, sql):
    reference = sql.query(
        f"""
        SELECT field, value, count(*) AS n
        FROM observation_records UNPIVOT (value FOR field IN ({", ".join(RECORD_FIELDS)})) GROUP BY ALL"""
    )
    exact_counts = {
        (row["field"], row["value"]): row["n"] for row in reference.to_pylist()
    }
    actual = collect_sorted_rows(
        observations.approx_frequent_values(spark, sql.data_dir)
    )
    _assert_frequent_values(
        actual, exact_counts, len(sql.result("observation_records"))
    )


def test_frequent_values_when_cardinality_exceeds_sketch_capacity(spark):
    text_expr = "CASE WHEN id % 1000 = 0 THEN 'spread' WHEN id < 1002 THEN 'bunched' WHEN id % 2001 = 0 THEN 'rare' END"
    df = spark.range(1_000_000, numPartitions=7).selectExpr(
        f"coalesce({text_expr}, string(id)) AS text"
    )
    actual = collect_sorted_rows(profiling.approx_frequent_values(df, ["text"]))
    _assert_frequent_values(
        actual, {("text", "spread"): 1000, ("text", "bunched"): 1000}, 1_000_000
    )
    assert profiling.approx_frequent_values(df.filter("id < 0"), ["text"]).isEmpty()


def test_exact_median(spark):
    rng = np.random.default_rng(0)
    groups = [[4.0], [1.0, 900.0], [2.0, 2.0, 2.0, 7.0], [0.1, 0.2, 0.3, 0.4]]
    groups += [rng.normal(0, 9, 501), rng.integers(0, 4, 500)]
    table = pa.table(
        {
            "key": np.repeat(range(len(groups)), list(map(len, groups))),
            "value": np.concatenate(groups),
        }
    )
    medians = exact_median(
        spark.createDataFrame(table).groupBy("key", "value").count(),
        ["key"],
        "value",
        "count",
        1,
    )
    assert collect_sorted_rows(medians) == [
        (key, np.median(values)) for key, values in enumerate(groups)
    ]
