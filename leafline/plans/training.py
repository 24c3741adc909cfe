"""Jobs that train and save models and report out-of-sample evaluation metrics."""

import logging
from datetime import UTC, datetime

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, year

from leafline.models import forecast, onset_map, status
from leafline.operators.weather import summarise_late_winter
from leafline.plans.layouts import forecast_table, year_table
from leafline.storage.reports import LENIENT, Reporter
from leafline.storage.scratch import materialize
from leafline.storage.table import Table

log = logging.getLogger(__name__)


def _report_evaluation(reporter: Reporter, name: str, evaluation: DataFrame) -> None:
    """Save and log evaluation metrics. Collecting is safe, as there are only a few rows per year or fold."""
    for row in sorted(reporter.keep(name, evaluation).collect()):
        log.info("%s: %s", name, row.asDict())


def train_status_model(
    labelled_days: DataFrame, output_dir: str, holdout_year: int
) -> tuple[DataFrame, DataFrame]:
    """Fit the status model on the days before ``holdout_year`` and save it to ``{output_dir}/model``.

    Returns the saved model and the holdout set.
    """
    is_holdout = year("observation_date") >= holdout_year
    model_table = Table(
        labelled_days.sparkSession, f"{output_dir}/model", rebalance=True
    )
    model_table.overwrite(
        status.fit_status_model(labelled_days.filter(~is_holdout)),
        {"trained_before": holdout_year},
    )
    return model_table.read(), labelled_days.filter(is_holdout)


def predict_status(
    labelled_days: DataFrame, output_dir: str, holdout_year: int
) -> DataFrame:
    """Train and save the status model, add ``p_yes`` to the holdout set, and report accuracy per year."""
    model, holdout = train_status_model(labelled_days, output_dir, holdout_year)
    predictions = status.predict(holdout, model)
    evaluation = status.evaluate(
        predictions.withColumn("year", year("observation_date")), "year"
    )
    _report_evaluation(
        Reporter(f"{output_dir}/reports"), "holdout_evaluation", evaluation
    )
    return predictions


def cross_validate_status(
    labelled_days: DataFrame, n_folds: int = 5, reporter: Reporter = LENIENT
) -> DataFrame:
    """Return out-of-fold predictions, with folds grouped by site, and report accuracy per fold."""
    predictions = status.cross_validate(labelled_days, n_folds)
    _report_evaluation(
        reporter, "fold_evaluation", status.evaluate(predictions, "fold")
    )
    return predictions


def predict_onset_map(
    onsets: DataFrame, weather: DataFrame, output_dir: str, holdout_year: int
) -> DataFrame:
    """Train the onset model on the years before ``holdout_year``, then predict onset days for every cell and year.

    The model is saved to a new folder under ``{output_dir}/models`` and reloaded for scoring. Predictions are
    written to ``{output_dir}/map``, partitioned by year, with the model path in the ``model`` metadata entry.
    """
    winter_features = materialize(summarise_late_winter(weather))
    onset_counts = materialize(onset_map.count_onsets_by_day(onsets, winter_features))
    is_holdout = col("year") >= holdout_year
    if onset_counts.filter(~is_holdout).isEmpty():
        raise ValueError(
            f"There is no onset with weather before {holdout_year} to learn from"
        )
    model_dir = f"{output_dir}/models/{datetime.now(UTC):%Y%m%dT%H%M%S%f}"
    onset_map.fit_onset_model(onset_counts.filter(~is_holdout)).save(model_dir)
    model = PipelineModel.load(model_dir)
    _report_evaluation(
        Reporter(f"{output_dir}/reports"),
        "holdout_error",
        onset_map.compute_yearly_mae(model, onset_counts.filter(is_holdout)),
    )
    table = year_table(onsets.sparkSession, f"{output_dir}/map")
    table.overwrite(
        onset_map.predict_onsets(model, winter_features).drop("warmth"),
        {"model": model_dir},
    )
    return table.read()


def forecast_spring_arrival(weather: DataFrame, output_dir: str) -> DataFrame:
    """Write spring arrival forecasts to ``{output_dir}/forecasts`` and report their error per year and issue day."""
    table = forecast_table(weather.sparkSession, f"{output_dir}/forecasts")
    table.overwrite(forecast.forecast_spring_arrival(weather))
    _report_evaluation(
        Reporter(f"{output_dir}/reports"),
        "forecast_error",
        forecast.forecast_errors(table.read()),
    )
    return table.read()
