"""NBSVM text classifier: a support vector machine with naive Bayes features (Wang and Manning, 2012).

Each text is represented as a set of hashed n-grams. Each binary feature is scaled by its log-count ratio
between the two classes, the vector is L2-normalised, and a linear hinge-loss model is fitted by dual
coordinate descent (Hsieh et al., 2008). Platt scaling converts margins to probabilities.

N-grams are built from both words and word *shapes*, so the model generalises to out-of-vocabulary words.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, xxhash64

from leafline.llm.bundles import ArtifactBundle
from leafline.llm.rows import bounded_sample, select_ids_and_texts
from leafline.llm.texts import (
    Words,
    sizes_to_offsets,
    mix64,
    make_text_udf,
    window_hashes,
)

FEATURE_BITS = 21
WORD_ORDERS, SHAPE_ORDERS = (1, 2), (1, 2, 3)

# Dual coordinate descent stops when no projected gradient exceeds TOLERANCE, or after MAX_PASSES epochs.
TOLERANCE, MAX_PASSES = 0.05, 40

CALIBRATION_FOLDS = 3


def _byte_shape(byte: int) -> int:
    char = chr(byte)
    return ord(
        "a"
        if byte > 127 or char.islower()
        else "A" if char.isupper() else "0" if char.isdigit() else char
    )


_SHAPES = np.array([_byte_shape(byte) for byte in range(256)], np.uint64)


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (text index, feature index) pairs as two parallel arrays.

    A word's shape encodes its first and last character classes and whether it repeats the previous word.
    """
    words = Words(texts)
    hashes = words.hashes()
    is_repeat = np.zeros(len(words), np.uint64)
    bigram_starts = words.window_starts(2)
    is_repeat[bigram_starts + 1] = hashes[bigram_starts] == hashes[bigram_starts + 1]
    shapes = mix64(
        (_SHAPES[words.data[words.starts]] * 256 + _SHAPES[words.data[words.ends - 1]])
        * 2
        + is_repeat
    )
    packed_keys = []
    for tokens, orders in ((hashes, WORD_ORDERS), (shapes, SHAPE_ORDERS)):
        for order in orders:
            starts = words.window_starts(order)
            features = window_hashes(tokens, order)[starts] >> np.uint64(
                64 - FEATURE_BITS
            )
            packed_keys.append(
                words.owners[starts] << FEATURE_BITS | features.view(np.int64)
            )
    packed_keys = np.sort(np.concatenate(packed_keys))
    packed_keys = packed_keys[np.diff(packed_keys, prepend=-1) > 0]
    return packed_keys >> FEATURE_BITS, packed_keys & (1 << FEATURE_BITS) - 1


def _extract_feature_lists(texts: pa.Array) -> pa.Array:
    text_idx, features = _extract_features(texts)
    return pa.LargeListArray.from_arrays(
        sizes_to_offsets(np.bincount(text_idx, minlength=len(texts))), features
    )


def log_count_ratios(
    examples: list[np.ndarray], y: np.ndarray, smoothing: float = 1.0
) -> np.ndarray:
    """Compute each feature's smoothed log-count ratio of class +1 to class -1. Unseen features get 0."""
    counts = np.zeros((2, 1 << FEATURE_BITS), np.float32)
    for features, label in zip(examples, y, strict=True):
        counts[int(label > 0)][features] += 1
    seen = counts.any(axis=0)
    if not seen.any():
        return counts[0]
    totals = counts.sum(axis=1, dtype=float) + smoothing * seen.sum()
    counts += smoothing
    return np.log(counts[1] / counts[0] * float(totals[0] / totals[1])) * seen


def dual_coordinate_descent(
    examples: list[np.ndarray], scales: np.ndarray, y: np.ndarray, cost: float
) -> tuple[np.ndarray, float]:
    """Return the weights and bias that minimise half their squared L2 norm plus ``cost`` times the total hinge loss.

    Each example lists the indices of a sparse vector whose values come from ``scales`` and are L2-normalised. These
    vectors are never materialized. The solver tracks each weight times its scale, which reduces a margin to a sum.
    """
    sq_scales = scales * scales
    scaled_weights = np.zeros_like(scales)
    bias = 0.0
    duals = [0.0] * len(examples)
    norms = [float(sq_scales.take(row).sum()) ** 0.5 for row in examples]
    y = y.tolist()
    rng = np.random.default_rng(0)
    for _ in range(MAX_PASSES):
        max_gradient = 0.0
        for i in rng.permutation(len(examples)).tolist():
            row, norm, curvature = examples[i], norms[i] or 1, 2 if norms[i] else 1
            gradient = y[i] * (float(scaled_weights.take(row).sum()) / norm + bias) - 1
            dual = min(max(duals[i] - gradient / curvature, 0.0), cost)
            if dual != duals[i]:
                delta, duals[i], max_gradient = (
                    (dual - duals[i]) * y[i],
                    dual,
                    max(max_gradient, abs(gradient)),
                )
                scaled_weights[row] += delta / norm * sq_scales.take(row)
                bias += delta
        if max_gradient < TOLERANCE:
            break
    return (
        np.divide(scaled_weights, scales, out=scaled_weights, where=scales != 0),
        bias,
    )


def _scale_features(features: np.ndarray, ratios: np.ndarray) -> np.ndarray:
    values = ratios.take(features)
    return values / (np.linalg.norm(values) or 1)


def _fit_svm(
    examples: list[np.ndarray], y: np.ndarray, cost: float
) -> tuple[np.ndarray, np.ndarray, float]:
    ratios = log_count_ratios(examples, y)
    return ratios, *dual_coordinate_descent(examples, ratios, y, cost)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(x / 2)) / 2


def _calibrate(examples: list[np.ndarray], y: np.ndarray, cost: float) -> np.ndarray:
    """Fit Platt scaling on out-of-fold margins and return the slope and intercept that map margins to log-odds."""
    design = np.ones((len(y), 2))
    folds = np.arange(len(y)) % CALIBRATION_FOLDS
    for fold in range(CALIBRATION_FOLDS):
        train_idx = np.flatnonzero(folds != fold)
        ratios, weights, bias = _fit_svm(
            [examples[i] for i in train_idx], y[train_idx], cost
        )
        for i in np.flatnonzero(folds == fold):
            design[i, 0] = (
                weights.take(examples[i]) @ _scale_features(examples[i], ratios) + bias
            )
    n_positive = (y > 0).sum()
    n_negative = (y < 0).sum()
    targets = np.where(y > 0, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2))
    # Weak L2 regularisation towards the standard sigmoid keeps the fit well-defined with few examples or one class.
    prior = coef = np.array([1.0, 0.0])
    l2_reg = 0.01
    for _ in range(50):
        p = _sigmoid(design @ coef)
        hessian = design.T * (p * (1 - p)) @ design + l2_reg * np.eye(2)
        coef = coef - np.clip(
            np.linalg.solve(
                hessian, design.T @ (p - targets) + l2_reg * (coef - prior)
            ),
            -1,
            1,
        )
    return coef


@dataclass(frozen=True)
class Classifier:
    """A fitted NBSVM model. Its size is fixed by ``FEATURE_BITS``, so it can be shipped to every task."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float
    slope: float
    intercept: float

    def _scores(self, texts: pa.Array) -> pa.Array:
        text_idx, features = _extract_features(texts)
        values = self.ratios[features]
        norms = np.sqrt(np.bincount(text_idx, values * values, len(texts)))
        margins = np.bincount(
            text_idx, values * self.weights[features], len(texts)
        ) / np.where(norms > 0, norms, 1)
        return pa.array(_sigmoid(self.slope * (margins + self.bias) + self.intercept))

    def score(self, text: Column | str) -> Column:
        """Predict the probability of label 1. Texts with no known n-grams, such as empty ones, use only the bias."""
        return make_text_udf(self._scores, pa.float64())(text)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a new bundle at ``path``. Zero-ratio features never affect scores and are omitted."""
        indices = np.flatnonzero(self.ratios)
        features = pa.table(
            {
                "feature": indices,
                "ratio": self.ratios[indices],
                "weight": self.weights[indices],
            }
        )
        params = {"bias": self.bias, "slope": self.slope, "intercept": self.intercept}
        ArtifactBundle(spark, path).save(
            {"features": spark.createDataFrame(features)}, params
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Classifier":
        """Load a saved model, which produces the same scores as the original."""
        bundle = ArtifactBundle(spark, path)
        indices, *columns = (
            column.to_numpy() for column in bundle.table("features").toArrow().columns
        )
        dense = np.zeros((2, 1 << FEATURE_BITS), np.float32)
        dense[:, indices] = columns
        return cls(*dense, **bundle.values)


def fit(
    docs: DataFrame,
    labels: DataFrame,
    cost: float = 1.0,
    max_examples: int = 20_000,
    max_bytes: int = 64 << 20,
) -> Classifier:
    """Train a classifier to predict ``labels`` (``doc_id``, ``label``) from document text alone.

    The model is fitted on a sample of at most ``max_examples`` labelled documents and ``max_bytes`` of text.
    Duplicate rows count once, and a very long text contributes one example built from an excerpt. Labels other
    than 0 and 1, and ids with conflicting labels, are ignored. With no examples every score is 0.5, and with a
    single class every score is biased towards that class.
    """
    mean_labels = (
        labels.filter("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(avg("label").alias("label"))
    )
    sample = bounded_sample(
        docs, max_examples, max_bytes, mean_labels.filter("label IN (0, 1)")
    )
    features = make_text_udf(_extract_feature_lists, pa.list_(pa.int32()))("text")
    table = sample.select(
        xxhash64("key").alias("rank"), "label", features.alias("features")
    ).toArrow()
    order = np.argsort(table["rank"].to_numpy())
    examples = [row.values.to_numpy() for row in table["features"]]
    examples, y = [examples[i] for i in order], 2 * table["label"].to_numpy()[order] - 1
    return Classifier(*_fit_svm(examples, y, cost), *_calibrate(examples, y, cost))


def score(docs: DataFrame, model: Classifier) -> DataFrame:
    """Compute a ``score`` between 0 and 1 for each document.

    Null texts are scored as empty, and long texts are not truncated. Every row is scored, even if its id is
    null or duplicated. Other columns are ignored, and empty input produces empty output.
    """
    return select_ids_and_texts(docs).select(
        "doc_id", model.score("text").alias("score")
    )


def filter_by_score(docs: DataFrame, model: Classifier, min_score: float) -> DataFrame:
    """Keep rows that score at least ``min_score``, preserving duplicates and all columns."""
    return docs.filter(model.score("text") >= min_score)
