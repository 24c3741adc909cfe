"""Grouped L2-regularised logistic regression for many groups with heavily skewed sizes.

MLlib fits one model per job, which would mean thousands of jobs. Here all groups and cross-validation
folds are fitted together. A small group is fitted within a single task. A large group is warm-started
from a fit on one random shard, then refined with Newton's method to the exact optimum over all its
rows. Each step needs only a quadratic approximation of the loss, which is additive across partitions,
so the rows are aggregated in place without a shuffle.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    ceil,
    col,
    count,
    exp,
    explode,
    expr,
    lit,
    posexplode,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from leafline.functions.batches import coalesce_batches
from leafline.operators.skew import broadcast_if_small
from leafline.storage.scratch import materialize

# Newton's method has converged once no coefficient changes by more than this.
TOLERANCE = 1e-5
MAX_NEWTON_STEPS = 100

_FIT_SCHEMA = "n_shards BIGINT, prior ARRAY<DOUBLE>, n_rows BIGINT, n_yes BIGINT, coefficients ARRAY<DOUBLE>"


def linear_score(features: Sequence[str], start: int = 0) -> Column:
    """Return the dot product of the SQL expressions ``features`` and ``coefficients`` from index ``start``."""
    return expr(
        " + ".join(
            f"({feature}) * coefficients[{i}]"
            for i, feature in enumerate(features, start)
        )
    )


def probability(score: Column) -> Column:
    """Convert a linear score to a probability with the logistic function."""
    return 1 / (1 + exp(-score))


def _compute_loss_summary(
    x: np.ndarray, y: np.ndarray, coefficients: np.ndarray
) -> np.ndarray:
    """Return the row count, positive count, loss, Newton right-hand side ``r`` and Hessian ``H`` as a flat array.

    Near ``coefficients`` the loss is ``b'Hb / 2 - r'b`` plus a constant. All components are additive over rows.
    """
    score = coefficients @ x
    odds = np.exp(-np.abs(score))
    prob = np.where(score > 0, 1, odds) / (1 + odds)
    loss = (np.log1p(odds) + np.maximum(score, 0)).sum() - score @ y
    hessian = (x * (prob * (1 - prob))) @ x.T
    return np.concatenate(
        [
            [len(y), y.sum(), loss],
            hessian @ coefficients + x @ (y - prob),
            hessian.ravel(),
        ]
    )


def _newton_step(model: dict, summary: np.ndarray, ridge: float) -> dict:
    """Take one Newton step from the loss summary at ``coefficients``, or halve the last step if the loss increased."""
    current = np.asarray(model["coefficients"])
    prior = np.asarray(model["prior"])
    n_features = len(current)
    best = current
    best_loss = summary[2] + ridge * np.square(current - prior).sum() / 2
    if best_loss > model["lowest"] * (1 + 1e-12):
        best = np.asarray(model["best"])
        best_loss = model["lowest"]
        candidate = (best + current) / 2
    else:
        hessian = summary[3 + n_features :].reshape(n_features, n_features)
        candidate = np.linalg.solve(
            hessian + ridge * np.eye(n_features),
            summary[3 : 3 + n_features] + ridge * prior,
        )
    solver_state = {
        "best": best,
        "lowest": best_loss,
        "moved": np.abs(candidate - best).max(),
    }
    return (
        model
        | solver_state
        | {
            "n_rows": int(summary[0]),
            "n_yes": int(summary[1]),
            "coefficients": candidate,
        }
    )


def _fit_shard(model: dict, x: np.ndarray, y: np.ndarray, ridge: float) -> dict:
    """Fit a model on one shard, dividing the ridge penalty by the number of shards."""
    model = model | {"coefficients": model["prior"], "lowest": np.inf}
    for _ in range(MAX_NEWTON_STEPS):
        summary = _compute_loss_summary(x, y, np.asarray(model["coefficients"]))
        model = _newton_step(model, summary, ridge / model["n_shards"])
        if model["moved"] <= TOLERANCE:
            return model
    raise ArithmeticError("A logistic fit did not converge")


def _iter_training_sets(
    design: pa.Table, models: list[dict]
) -> Iterator[tuple[dict, np.ndarray, np.ndarray]]:
    """Yield each of a group's models with its features (n_features x n_rows) and labels, excluding its held-out fold."""
    x = np.array(
        [
            column.to_numpy()
            for column in design.columns[design.column_names.index("x0") :]
        ]
    )
    y = design["y"].to_numpy()
    folds = design["fold"].to_numpy()
    for model in models:
        train_mask = folds != model["fold"]
        yield model, x.compress(train_mask, axis=1), y[train_mask]


def _extend_schema(
    keys_df: DataFrame, columns_ddl: str
) -> tuple[StructType, pa.Schema]:
    schema = StructType(keys_df.schema.fields + StructType.fromDDL(columns_ddl).fields)
    return schema, to_arrow_schema(schema)


@dataclass(frozen=True)
class GroupedLogistic:
    """Minimises the negative log-likelihood plus ``ridge * |b - prior|^2 / 2`` for each group of ``keys``.

    ``features``, ``label`` (0 or 1), ``row_id`` (unique within a group) and ``fold`` are non-null SQL
    expressions. Each group gets one model per value in ``held_out``, trained on all other folds.
    ``shard_rows`` is the approximate maximum number of rows a task holds at a time. It does not affect
    the fit beyond ``TOLERANCE``.
    """

    keys: Sequence[str]
    features: Sequence[str]
    label: str
    row_id: str
    fold: str = "0"
    held_out: Sequence[int] = (-1,)
    ridge: float = 1.0
    shard_rows: int = 200_000

    def fit(self, df: DataFrame, priors: DataFrame | None = None) -> DataFrame:
        """Fit the models and return ``n_rows``, ``n_yes`` and ``coefficients`` per group and held-out ``fold``.

        ``priors`` is the output of a fit on coarser groups; if omitted, the prior is 0. ``df`` is scanned
        several times.
        """
        keys = list(self.keys)
        shard_counts = materialize(
            df.groupBy(*keys).agg(ceil(count("*") / self.shard_rows).alias("n_shards"))
        )
        models = shard_counts.withColumn("fold", explode(lit(list(self.held_out))))
        if priors is None:
            models = models.withColumn(
                "prior", array_repeat(lit(0.0), len(self.features))
            )
        else:
            join_keys = [name for name in (*keys, "fold") if name in priors.columns]
            models = models.join(
                priors.selectExpr(*join_keys, "coefficients AS prior"), join_keys
            )

        large_groups = shard_counts.where("n_shards > 1")
        shard_id = expr(f"coalesce(pmod(xxhash64({self.row_id}), n_shards), 0)")
        first_shards = df.join(broadcast_if_small(large_groups), keys, "left").where(
            shard_id == 0
        )
        fits = self._fit_each(first_shards, models)
        output_columns = (*keys, "fold", "n_rows", "n_yes", "coefficients")
        if large_groups.isEmpty():
            return fits.select(*output_columns)
        fits = materialize(fits)
        refined = self._refine(df, fits.where("n_shards > 1"))
        return (
            fits.where("n_shards = 1")
            .select(*output_columns)
            .union(refined.select(*output_columns))
        )

    def _design(self, df: DataFrame) -> DataFrame:
        features = (
            f"double({feature}) AS x{i}" for i, feature in enumerate(self.features)
        )
        return df.selectExpr(
            *self.keys, f"{self.fold} AS fold", f"double({self.label}) AS y", *features
        )

    def _fit_each(self, df: DataFrame, models: DataFrame) -> DataFrame:
        """Fit each model on its group's rows. Each group must be small enough for a single task."""
        keys, ridge = list(self.keys), self.ridge
        schema, arrow_schema = _extend_schema(models.select(*keys, "fold"), _FIT_SCHEMA)

        def fit_group(shard: pa.Table, group_models: pa.Table) -> pa.Table:
            fits = [
                _fit_shard(model, x, y, ridge)
                for model, x, y in _iter_training_sets(shard, group_models.to_pylist())
            ]
            return pa.Table.from_pylist(fits, arrow_schema)

        # Compute features after the shuffle because they are wider than their source columns.
        # Sorting by row id fixes the summation order, which makes fits deterministic.
        design = self._design(
            df.repartition(*keys).sortWithinPartitions(
                *keys, expr(f"xxhash64({self.row_id})")
            )
        )
        return (
            design.groupBy(*keys)
            .cogroup(models.groupBy(*keys))
            .applyInArrow(fit_group, schema)
        )

    def _refine(self, df: DataFrame, initial_fits: DataFrame) -> DataFrame:
        """Fit the large groups on all their rows, warm-starting from their first-shard fits."""
        fits = initial_fits.withColumns(
            {"best": col("coefficients"), "lowest": lit(np.inf), "moved": lit(np.inf)}
        )
        converged = col("moved") <= TOLERANCE
        for _ in range(MAX_NEWTON_STEPS):
            unconverged = fits.where(~converged)
            # The collect is small: each fold has at most one model per ``shard_rows`` rows.
            active_models = [
                row.asDict()
                for row in unconverged.select(
                    *self.keys, "fold", "coefficients"
                ).collect()
            ]
            if not active_models:
                return fits
            active_rows = df.join(
                broadcast(unconverged.select(*self.keys)), list(self.keys), "left_semi"
            )
            fits = materialize(
                self._advance(
                    unconverged, self._summaries(active_rows, active_models)
                ).union(fits.where(converged))
            )
        raise ArithmeticError("A logistic fit did not converge")

    def _summaries(self, df: DataFrame, models: list[dict]) -> DataFrame:
        """Compute each model's partial loss ``summary`` at its current ``coefficients``, at most one per core."""
        keys = list(self.keys)
        shard_rows = self.shard_rows
        models_by_group = {}
        for model in models:
            models_by_group.setdefault(tuple(model[key] for key in keys), []).append(
                model
            )
        schema, arrow_schema = _extend_schema(
            df.select(*keys), "fold INT, summary ARRAY<DOUBLE>"
        )

        def summarise_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            totals = {}
            for chunk in coalesce_batches(batches, shard_rows):
                indexed = chunk.select(keys).append_column(
                    "_row", pa.array(np.arange(len(chunk)))
                )
                groups = indexed.group_by(keys, use_threads=False).aggregate(
                    [("_row", "list")]
                )
                for group, indices in zip(
                    groups.select(keys).to_pylist(), groups["_row_list"], strict=True
                ):
                    for model, x, y in _iter_training_sets(
                        chunk.take(indices.values),
                        models_by_group[tuple(group.values())],
                    ):
                        model_key = (*group.values(), model["fold"])
                        totals[model_key] = totals.get(
                            model_key, 0
                        ) + _compute_loss_summary(
                            x, y, np.asarray(model["coefficients"])
                        )
            partials = [
                dict(zip(schema.names, (*model_key, summary), strict=True))
                for model_key, summary in totals.items()
            ]
            yield pa.RecordBatch.from_pylist(partials, arrow_schema)

        return (
            self._design(df)
            .coalesce(df.sparkSession.sparkContext.defaultParallelism)
            .mapInArrow(summarise_partition, schema)
        )

    def _advance(self, models: DataFrame, partials: DataFrame) -> DataFrame:
        """Sum the partial summaries element-wise and take one Newton step per model."""
        model_keys = [*self.keys, "fold"]
        ridge = self.ridge
        element_sums = (
            partials.select(*model_keys, posexplode("summary"))
            .groupBy(*model_keys, "pos")
            .agg(expr("sum(col) AS sum"))
        )
        summaries = element_sums.groupBy(*model_keys).agg(
            expr("sort_array(collect_list(struct(pos, sum))).sum AS summary")
        )
        state_ddl = f"{_FIT_SCHEMA}, best ARRAY<DOUBLE>, lowest DOUBLE, moved DOUBLE"
        schema, arrow_schema = _extend_schema(models.select(*model_keys), state_ddl)

        def update_models(batch: pa.RecordBatch) -> pa.RecordBatch:
            updated = [
                _newton_step(row, np.asarray(row["summary"]), ridge)
                for row in batch.to_pylist()
            ]
            return pa.RecordBatch.from_pylist(updated, arrow_schema)

        return summaries.join(models, model_keys).mapInArrow(
            lambda batches: map(update_models, batches), schema
        )
