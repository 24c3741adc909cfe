"""Model the probability that a plant shows a phenophase on a given day.

The status model is a two-level additive logistic model. Each phenophase gets a pooled curve fitted
on all species. Each species then gets its own curve, regularised towards the pooled one, so rare
and unseen species benefit from the other species' data.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    desc,
    expr,
    floor,
    inline,
    lit,
    row_number,
    struct,
)

from leafline.models.logistic import GroupedLogistic, linear_score, probability
from leafline.operators.features import attach_weather, with_cell_id
from leafline.operators.phenology import drop_uncertain_reports
from leafline.operators.skew import broadcast_if_small
from leafline.schemas import OBSERVATION_KEY, SPECIES_PHENOPHASE_KEY
from leafline.storage.scratch import materialize


@dataclass(frozen=True)
class Measure:
    """An input feature of the status model, with its time ``window`` and its terms as SQL expressions."""

    name: str
    window: str
    terms: tuple[str, ...]


def _temperature_measure(days: int) -> Measure:
    scaled_temp = f"coalesce(tmean_{days} / 10 - 1, 0)"
    return Measure(
        f"tmean_{days}", f"{days} days", (scaled_temp, f"pow({scaled_temp}, 2)")
    )


def _precipitation_measure(days: int) -> Measure:
    return Measure(
        f"ppt_{days}",
        f"{days} days",
        (f"coalesce(log1p(ppt_{days} * 30 / {days}) - 4, 0)",),
    )


# Rolling window lengths for temperature and precipitation. All are included, and the fit determines their weights.
WINDOW_DAYS = (7, 30, 90)

_DAY_OF_YEAR_ANGLE = "2 * pi() * dayofyear(observation_date) / 366"

# Terms are scaled to about 1 because the ridge penalty treats them equally. Missing measures are imputed with a typical value.
MEASURES = (
    # A piecewise linear basis over log growing degree days lets the probability rise and fall steeply anywhere.
    Measure(
        "gdd_sum",
        "since 1 January",
        tuple(f"2 * greatest(1 - abs(log1p(gdd_sum) - {k}), 0)" for k in range(10)),
    ),
    Measure("chill_days", "since 1 June", ("chill_days / 100",)),
    *map(_temperature_measure, WINDOW_DAYS),
    *map(_precipitation_measure, WINDOW_DAYS),
)

# Control for day of year so that seasonality is not attributed to the weather features.
_INPUTS = (
    *MEASURES,
    Measure(
        "day_of_year",
        "the day itself",
        (f"sin({_DAY_OF_YEAR_ANGLE})", f"cos({_DAY_OF_YEAR_ANGLE})"),
    ),
)
TERMS = ("1", *(term for measure in _INPUTS for term in measure.terms))

# Number of score bins used to compute the area under the ROC curve.
ROC_BINS = 10_000

# Non-key observation columns read by ``build_labelled_days``.
LABEL_FIELDS = (
    "site_id",
    "latitude",
    "longitude",
    "observation_date",
    "phenophase_status",
)

_ROW_ID = ", ".join(OBSERVATION_KEY)


def build_labelled_days(
    observations: DataFrame, weather: DataFrame, windows: Sequence[int] = WINDOW_DAYS
) -> DataFrame:
    """Join yes/no reports to their weather features, drop those without weather, and materialize for reuse."""
    label_columns = (
        *OBSERVATION_KEY,
        "site_id",
        "observation_date",
        "phenophase_status",
    )
    labels = with_cell_id(drop_uncertain_reports(observations)).select(
        *label_columns, "cell"
    )
    days = attach_weather(labels, weather, mean_days=windows, rain_days=windows).filter(
        "gdd_sum IS NOT NULL"
    )
    feature_columns = (
        "gdd_sum",
        "chill_days",
        *(f"{name}_{window}" for name in ("tmean", "ppt") for window in windows),
    )
    return materialize(days.select(*label_columns, *feature_columns))


def fit_activity_curves(
    days: DataFrame, shard_rows: int = GroupedLogistic.shard_rows
) -> DataFrame:
    """Fit the logistic curve ``b0 + b1 x + b2 x^2`` per species and phenophase, where ``x = ln(1 + gdd_sum) - 6``.

    A unit ridge penalty keeps the coefficients finite even when all labels in a group are the same.
    """
    x = "log1p(gdd_sum) - 6"
    estimator = GroupedLogistic(
        SPECIES_PHENOPHASE_KEY,
        ("1", x, f"pow({x}, 2)"),
        "phenophase_status",
        _ROW_ID,
        shard_rows=shard_rows,
    )
    return estimator.fit(days).selectExpr(
        *SPECIES_PHENOPHASE_KEY,
        "n_rows",
        "n_yes",
        *(f"coefficients[{i}] AS b{i}" for i in range(3)),
    )


def fit_status_model(
    days: DataFrame, n_folds: int = 0, shard_rows: int = GroupedLogistic.shard_rows
) -> DataFrame:
    """Fit the status model on the output of ``build_labelled_days``.

    The model is a table of ``coefficients`` for ``TERMS`` by species and phenophase. Rows with a null
    species hold each phenophase's pooled curve. If ``n_folds`` is set, ``days`` must have a ``fold``
    column, and the result has one model per fold, trained only on the other folds.
    """
    fold_options = {"fold": "fold", "held_out": range(n_folds)} if n_folds else {}
    options = dict(
        features=TERMS, label="phenophase_status", row_id=_ROW_ID, shard_rows=shard_rows
    )
    pooled_fits = materialize(
        GroupedLogistic(["phenophase_id"], **options, **fold_options).fit(days)
    )
    species_fits = GroupedLogistic(
        SPECIES_PHENOPHASE_KEY, **options, **fold_options
    ).fit(days, priors=pooled_fits)
    model = species_fits.unionByName(pooled_fits, allowMissingColumns=True)
    return model if n_folds else model.drop("fold")


def _with_coefficients(days: DataFrame, model: DataFrame) -> DataFrame:
    join_keys = [name for name in ("phenophase_id", "fold") if name in model.columns]
    model = broadcast_if_small(model)
    species_fits = model.selectExpr(*join_keys, "species_id", "coefficients AS own")
    pooled_fits = model.filter("species_id IS NULL").selectExpr(
        *join_keys, "coefficients AS shared"
    )
    joined = days.join(species_fits, [*join_keys, "species_id"], "left").join(
        pooled_fits, join_keys, "left"
    )
    return joined.withColumn(
        "coefficients", expr(f"coalesce(own, shared, array_repeat(0D, {len(TERMS)}))")
    )


def predict(days: DataFrame, model: DataFrame) -> DataFrame:
    """Add the probability ``p_yes`` predicted by a stored model. Unseen phenophases default to 0.5."""
    return _with_coefficients(days, model).select(
        *days.columns, probability(linear_score(TERMS)).alias("p_yes")
    )


def cross_validate(days: DataFrame, n_folds: int = 5) -> DataFrame:
    """Add ``fold`` (site id modulo ``n_folds``) and the out-of-fold prediction ``p_yes``."""
    days = days.withColumn("fold", col("site_id") % n_folds)
    return predict(days, materialize(fit_status_model(days, n_folds)))


def evaluate(predictions: DataFrame, key: str) -> DataFrame:
    """Compute ROC AUC, mean squared error (MSE) and the MSE of the best constant baseline per ``key``."""
    bins = predictions.groupBy(key, floor(col("p_yes") * ROC_BINS).alias("bin")).agg(
        expr("double(count_if(phenophase_status = 1)) AS yes"),
        expr("double(count_if(phenophase_status = 0)) AS no"),
        expr("sum(pow(p_yes - phenophase_status, 2)) AS squared_error"),
    )
    negatives_below = (
        F.sum("no").over(Window.partitionBy(key).orderBy("bin")) - col("no") / 2
    )
    return (
        bins.withColumn("outranked", negatives_below)
        .groupBy(key)
        .agg(
            expr("bigint(sum(yes + no)) AS n_rows"),
            expr("try_divide(sum(yes * outranked), sum(yes) * sum(no)) AS auc"),
            expr("sum(squared_error) / sum(yes + no) AS mse"),
            expr("sum(yes) * sum(no) / pow(sum(yes + no), 2) AS constant_mse"),
        )
    )


def compute_feature_importance(days: DataFrame, model: DataFrame) -> DataFrame:
    """Rank ``MEASURES`` by feature importance on ``days``, per species and phenophase.

    ``mse_increase`` is the increase in mean squared error when a measure's contribution to the score
    is replaced by its mean, which removes its signal but preserves the average score. Pass held-out
    data; a measure that hurts predictions then has negative importance.
    """
    offsets = [
        1 + sum(len(preceding.terms) for preceding in _INPUTS[:i])
        for i in range(len(_INPUTS))
    ]
    contributions = {
        f"part_{m.name}": linear_score(m.terms, start=offset)
        for m, offset in zip(_INPUTS, offsets, strict=True)
    }
    scored = _with_coefficients(days, model).withColumns(contributions)
    scored = scored.selectExpr(
        *SPECIES_PHENOPHASE_KEY,
        "phenophase_status",
        *contributions,
        f"coefficients[0] + {' + '.join(contributions)} AS score",
    )
    means = scored.groupBy(*SPECIES_PHENOPHASE_KEY).agg(
        *(avg(name).alias(f"mean_{name}") for name in contributions)
    )

    def mse(score_expr: str) -> Column:
        return avg(F.pow(probability(expr(score_expr)) - col("phenophase_status"), 2))

    mse_increases = [
        struct(
            lit(measure.name).alias("measure"),
            lit(measure.window).alias("time_window"),
            (
                mse(f"score - part_{measure.name} + mean_part_{measure.name}")
                - mse("score")
            ).alias("mse_increase"),
        )
        for measure in MEASURES
    ]
    rank = row_number().over(
        Window.partitionBy(*SPECIES_PHENOPHASE_KEY).orderBy(
            desc("mse_increase"), "measure"
        )
    )
    return (
        scored.join(
            broadcast_if_small(materialize(means)), list(SPECIES_PHENOPHASE_KEY)
        )
        .groupBy(*SPECIES_PHENOPHASE_KEY)
        .agg(expr("count(*) AS n_rows"), array(*mse_increases).alias("losses"))
        .select(*SPECIES_PHENOPHASE_KEY, inline("losses"), "n_rows")
        .withColumn("importance_rank", rank)
    )
