"""Queries for model training, evaluation and inference."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from leafline.models import censoring, climate, kriging, patterns, status, thermal_time
from leafline.operators.phenology import ONSET_FIELDS
from leafline.operators.weather import get_land_cells, summarise_late_winter
from leafline.plans import training
from leafline.queries.landing import LandingZone, resolve_output_dir, create_reporter
from leafline.queries.observations import FIRST_LEAVES_PHENOPHASE_ID
from leafline.schemas import OBSERVATION_KEY
from leafline.storage.table import Table

# First year of the holdout set. Models are trained on earlier years.
HOLDOUT_YEAR = 2022


def _load_labelled_days(spark: SparkSession, data_dir: str) -> DataFrame:
    landing = LandingZone(spark, data_dir)
    return status.build_labelled_days(
        landing.observations(status.LABEL_FIELDS), landing.weather()
    )


def predict_status(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    holdout_year: int = HOLDOUT_YEAR,
) -> DataFrame:
    """Train a daily phenophase status classifier on weather features and score the holdout years."""
    labelled_days = _load_labelled_days(spark, data_dir)
    folder = resolve_output_dir(spark, output_dir)
    return training.predict_status(labelled_days, folder, holdout_year).select(
        *OBSERVATION_KEY, "phenophase_status", "p_yes"
    )


def cross_validate_status(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cross-validate the status model to measure how well it generalises to unseen sites."""
    labelled_days = _load_labelled_days(spark, data_dir)
    reporter = create_reporter(spark, output_dir)
    predictions = training.cross_validate_status(labelled_days, reporter=reporter)
    return predictions.select(*OBSERVATION_KEY, "fold", "phenophase_status", "p_yes")


def weather_driver_importance(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    holdout_year: int = HOLDOUT_YEAR,
) -> DataFrame:
    """Rank the status model's weather variables and time windows by feature importance on the holdout years."""
    labelled_days = _load_labelled_days(spark, data_dir)
    folder = resolve_output_dir(spark, output_dir)
    model, holdout = training.train_status_model(labelled_days, folder, holdout_year)
    return status.compute_feature_importance(holdout, model)


def fit_activity_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the probability of a positive status against cumulative degree days, per species and phenophase."""
    landing = LandingZone(spark, data_dir)
    labelled_days = status.build_labelled_days(
        landing.observations(status.LABEL_FIELDS), landing.weather(), windows=()
    )
    return status.fit_activity_curves(labelled_days)


def fit_thermal_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the base temperature and degree-day threshold that best explain onsets, per species and phenophase."""
    landing = LandingZone(spark, data_dir)
    return thermal_time.fit_thermal_thresholds(landing.onsets(), landing.weather())


def onset_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the onset distribution per species and phenophase, correcting for interval censoring between visits."""
    return censoring.onset_distribution(
        LandingZone(spark, data_dir).observations(ONSET_FIELDS)
    )


def predict_onset_map(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    holdout_year: int = HOLDOUT_YEAR,
    phenophase_id: int = FIRST_LEAVES_PHENOPHASE_ID,
) -> DataFrame:
    """Train and save an onset model (default: first leaves) on late-winter weather, then score every cell and year."""
    landing = LandingZone(spark, data_dir)
    folder = resolve_output_dir(spark, output_dir)
    onsets = landing.onsets().filter(col("phenophase_id") == phenophase_id)
    return training.predict_onset_map(
        onsets, landing.weather(by_place=True), folder, holdout_year
    )


def forecast_spring_arrival(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Generate and evaluate in-season forecasts of each cell's spring arrival day."""
    return training.forecast_spring_arrival(
        LandingZone(spark, data_dir).weather(), resolve_output_dir(spark, output_dir)
    )


def kriged_onset_surface(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate observed onsets by kriging, per phenophase and year, with an uncertainty estimate for each cell."""
    landing = LandingZone(spark, data_dir)
    weather = landing.weather(by_place=True)
    return kriging.krige_onset_surface(
        landing.onsets(), summarise_late_winter(weather), get_land_cells(weather)
    )


def climate_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the grid cells into six zones of similar climate."""
    return climate.climate_zones(LandingZone(spark, data_dir).weather(by_place=True))


def weather_patterns(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_patterns: int = 3,
) -> DataFrame:
    """Compute the leading spatial temperature patterns, write their daily scores and return their loadings."""
    decomposition = patterns.compute_weather_patterns(
        LandingZone(spark, data_dir).weather(), n_patterns
    )
    Table(spark, f"{resolve_output_dir(spark, output_dir)}/strengths").overwrite(
        decomposition.strengths
    )
    return decomposition.loadings
