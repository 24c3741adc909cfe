"""Predict the onset day of year from a cell's latitude and late-winter warmth."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from leafline.functions.geometry import cell_id
from leafline.operators.features import with_cell_id


def count_onsets_by_day(onsets: DataFrame, winter_weather: DataFrame) -> DataFrame:
    """Count onsets (``n``) per cell, year and day, and join the output of ``weather.summarise_late_winter``."""
    onset_counts = (
        with_cell_id(onsets)
        .groupBy("cell", "year", "onset_doy")
        .agg(expr("count(*) AS n"))
    )
    return onset_counts.join(
        winter_weather.withColumn("cell", cell_id("lat", "lon")), ["cell", "year"]
    )


def fit_onset_model(onset_counts: DataFrame) -> PipelineModel:
    """Fit a linear regression on ``count_onsets_by_day`` output, using cell-year medians for robustness to outliers."""
    medians = onset_counts.groupBy("lat", "lon", "year", "warmth").agg(
        expr("percentile(onset_doy, 0.5, n) AS label"), expr("double(sum(n)) AS weight")
    )
    assembler = VectorAssembler(inputCols=["warmth", "lat"], outputCol="features")
    regression = LinearRegression(weightCol="weight", solver="normal", regParam=1e-3)
    return Pipeline(stages=[assembler, regression]).fit(medians)


def predict_onsets(model: PipelineModel, winter_weather: DataFrame) -> DataFrame:
    """Add ``predicted_doy``, clamped to [1, 366]. Requires the ``lat`` and ``warmth`` columns."""
    return model.transform(winter_weather).selectExpr(
        *winter_weather.columns, "least(greatest(prediction, 1), 366) AS predicted_doy"
    )


def compute_yearly_mae(model: PipelineModel, onset_counts: DataFrame) -> DataFrame:
    """Compute the model's mean absolute error per year on ``count_onsets_by_day`` output."""
    return (
        predict_onsets(model, onset_counts)
        .groupBy("year")
        .agg(
            expr("sum(n) AS n_onsets"),
            expr("sum(n * abs(predicted_doy - onset_doy)) / sum(n) AS mae_days"),
        )
    )
