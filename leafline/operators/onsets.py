"""Statistics computed from the output of ``phenology.plant_onsets``.

Exact quantiles are memory-safe even for the most common species: Spark's ``percentile`` keeps one
counter per distinct value and merges counters across tasks, and a year has at most 366 days.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from leafline.operators.phenology import PLANT_PHENOPHASE_KEY
from leafline.operators.skew import skew_aware_join
from leafline.schemas import SPECIES_PHENOPHASE_KEY
from leafline.storage.scratch import materialize

LAT_BAND_EXPR = "int(floor(latitude)) AS lat_band"


def summarise_onsets_by_latitude(onsets: DataFrame) -> DataFrame:
    """Compute the p10, median and p90 onset day per species, phenophase, year and one-degree latitude band."""
    band_stats = onsets.groupBy(
        *SPECIES_PHENOPHASE_KEY, "year", expr(LAT_BAND_EXPR)
    ).agg(
        expr("count(*) AS n_plants"),
        expr("percentile(onset_doy, array(0.1, 0.5, 0.9)) AS doy"),
    )
    return band_stats.selectExpr(
        "* EXCEPT (doy)",
        "doy[0] AS doy_p10",
        "doy[1] AS doy_median",
        "doy[2] AS doy_p90",
    )


def find_onset_outliers(
    onsets: DataFrame, min_peers: int = 5, iqr_factor: float = 1.5
) -> DataFrame:
    """Return onsets more than ``iqr_factor`` interquartile ranges below Q1 or above Q3 of their peer group.

    A peer group is all onsets with the same species, phenophase and latitude band, across all years.
    """
    banded_onsets = materialize(
        onsets.selectExpr(*PLANT_PHENOPHASE_KEY, "year", "onset_doy", LAT_BAND_EXPR)
    )
    peer_key = (*SPECIES_PHENOPHASE_KEY, "lat_band")
    quartiles = (
        banded_onsets.groupBy(*peer_key)
        .agg(
            expr("count(*) AS n_peers"),
            expr("percentile(onset_doy, array(0.25, 0.75)) AS q"),
        )
        .filter(col("n_peers") >= min_peers)
        .selectExpr(*peer_key, "n_peers", "q[0] AS q1", "q[1] AS q3")
    )
    day = col("onset_doy")
    q1 = col("q1")
    q3 = col("q3")
    direction = when(day < q1 - iqr_factor * (q3 - q1), "early").when(
        day > q3 + iqr_factor * (q3 - q1), "late"
    )
    return (
        skew_aware_join(banded_onsets, materialize(quartiles), peer_key)
        .select(
            *PLANT_PHENOPHASE_KEY,
            "year",
            "onset_doy",
            "n_peers",
            "q1",
            "q3",
            direction.alias("side")
        )
        .filter("side IS NOT NULL")
    )


def fit_onset_trends(onsets: DataFrame) -> DataFrame:
    """Estimate the onset trend in days per year for each species and phenophase.

    Uses the within-plant (fixed-effects) least-squares slope, so late-onset plants entering the dataset
    or early-onset plants leaving it do not bias the trend. Per-plant sums are integers and therefore exact.
    """
    plant_stats = onsets.groupBy(*PLANT_PHENOPHASE_KEY).agg(
        expr("count(*) AS n"),
        expr("count(*) * sum(year * onset_doy) - sum(year) * sum(onset_doy) AS n_xy"),
        expr("count(*) * sum(year * year) - sum(year) * sum(year) AS n_xx"),
    )
    return (
        plant_stats.filter("n > 1")
        .groupBy(*SPECIES_PHENOPHASE_KEY)
        .agg(
            expr("count(*) AS n_plants"),
            expr("sum(n) AS n_onsets"),
            expr("sum(n_xy / n) / sum(n_xx / n) AS days_per_year"),
        )
    )


def compute_phenophase_lags(onsets: DataFrame) -> DataFrame:
    """Summarise the days between onsets in the same plant and year, per species and phenophase pair.

    Each collected array has one entry per phenophase, so its size does not grow with the data.
    """
    plant_years = onsets.groupBy("individual_id", "species_id", "year").agg(
        expr("sort_array(collect_list(struct(phenophase_id, onset_doy))) AS calendar")
    )
    lags = (
        plant_years.selectExpr(
            "species_id", "calendar", "posexplode(calendar) AS (i, a)"
        )
        .selectExpr(
            "species_id", "a", "explode(slice(calendar, i + 2, size(calendar))) AS b"
        )
        .selectExpr(
            "species_id",
            "a.phenophase_id AS phenophase_a",
            "b.phenophase_id AS phenophase_b",
            "b.onset_doy - a.onset_doy AS lag",
        )
    )
    return lags.groupBy("species_id", "phenophase_a", "phenophase_b").agg(
        expr("count(*) AS n_pairs"),
        expr("avg(lag) AS mean_lag"),
        expr("median(lag) AS median_lag"),
        expr("count_if(lag < 0) AS n_reversed"),
    )
