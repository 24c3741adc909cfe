"""Degree-day model: a phenophase begins once cumulative degree days above a base temperature reach a threshold."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    dayofyear,
    expr,
    floor,
    least,
    lit,
    year,
)

from leafline.functions.thermal import daily_mean, degree_days, has_temperatures
from leafline.operators.features import count_onsets, filter_weather_to_cells
from leafline.operators.skew import join_lookup
from leafline.schemas import SPECIES_PHENOPHASE_KEY
from leafline.storage.scratch import materialize

# Day of year predicted when a threshold is never reached.
NOT_REACHED_DOY = 366


def _predict_candidate_days(
    weather: DataFrame,
    base_temps: Sequence[int],
    threshold_step: int,
    n_thresholds: int,
) -> DataFrame:
    """Return the first day with temperatures and each candidate's predicted day, ordered by base, per ``cell`` and year."""
    daily_means = weather.filter(has_temperatures()).select(
        "cell",
        year("time").alias("year"),
        dayofyear("time").alias("doy"),
        daily_mean().alias("mean"),
    )
    window = Window.partitionBy("cell", "year").orderBy("doy")
    threshold_counts, crossing_exprs = {}, []
    for i, base_temp in enumerate(base_temps):
        daily_gdd = degree_days(col("mean"), base_temp)
        # Count the thresholds reached before and after each day.
        for name, frame_end in ((f"before{i}", -1), (f"after{i}", 0)):
            gdd_sum = F.sum(daily_gdd).over(
                window.rowsBetween(Window.unboundedPreceding, frame_end)
            )
            threshold_counts[name] = least(
                floor(coalesce(gdd_sum, lit(0.0)) / threshold_step), lit(n_thresholds)
            ).cast("int")
        # Repeat each day once per threshold it crosses.
        crossing_days = f"collect_list(IF(after{i} > before{i}, array_repeat(doy, after{i} - before{i}), NULL))"
        crossing_exprs += [
            f"sort_array(flatten({crossing_days}))",
            f"array_repeat({NOT_REACHED_DOY}, {n_thresholds} - max(after{i}))",
        ]
    return (
        daily_means.withColumns(threshold_counts)
        .groupBy("cell", "year")
        .agg(
            expr("min(doy) AS first_doy"),
            expr(f"concat({', '.join(crossing_exprs)}) AS predicted"),
        )
    )


def fit_thermal_thresholds(
    onsets: DataFrame,
    weather: DataFrame,
    base_temps: Sequence[int] = (0, 5, 10),
    threshold_step: int = 25,
    max_threshold: int = 1500,
) -> DataFrame:
    """Find the base temperature and threshold with the lowest mean absolute error per species and phenophase.

    The grid search covers all ``base_temps`` and all multiples of ``threshold_step`` up to ``max_threshold``.
    Ties go to the lowest base, then the lowest threshold. Predictions depend only on cell and year, so they
    are computed once and reused for all plants in the cell. Onsets before their cell's first temperature
    record of the year are excluded.
    """
    base_temps = sorted(base_temps)
    n_thresholds = max_threshold // threshold_step
    onset_counts = materialize(count_onsets(onsets))
    predictions = _predict_candidate_days(
        filter_weather_to_cells(weather, onset_counts),
        base_temps,
        threshold_step,
        n_thresholds,
    )
    errors = (
        join_lookup(onset_counts, predictions, ["cell", "year"])
        .filter("first_doy <= onset_doy")
        .selectExpr(
            *SPECIES_PHENOPHASE_KEY,
            "onset_doy",
            "n",
            "posexplode(predicted) AS (candidate, doy)",
        )
        .groupBy(*SPECIES_PHENOPHASE_KEY, "candidate")
        .agg(expr("sum(n * abs(doy - onset_doy)) AS total"), expr("sum(n) AS n_onsets"))
    )
    best_candidates = errors.groupBy(*SPECIES_PHENOPHASE_KEY).agg(
        expr("min(struct(total, candidate, n_onsets)) AS best")
    )
    return best_candidates.selectExpr(
        *SPECIES_PHENOPHASE_KEY,
        "best.n_onsets",
        f"array({', '.join(map(str, base_temps))})[best.candidate DIV {n_thresholds}] AS base_temp",
        f"(best.candidate % {n_thresholds} + 1) * {threshold_step} AS threshold",
        "best.total / best.n_onsets AS mae_days",
    )
