"""Batch and streaming inference on a ``features`` column using model bundles.

Scoring is a projection: it needs no shuffle, and each Arrow batch takes a few matrix products.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr, get, lit, posexplode
from pyspark.sql.types import ArrayType, DoubleType

from cohortlens.functions.labels import predicted_label
from cohortlens.functions.literals import typed_literal
from cohortlens.functions.vectors import as_features, feature_names
from cohortlens.model.bundle import Bundle
from cohortlens.model.network import as_matrix, sigmoid

# Scaled inputs of this magnitude saturate the output but stay well clear of overflow in a layer.
_SATURATING_INPUT = 1e150


def _get_feature_indices(
    available: Sequence[str], required: Sequence[str]
) -> list[int]:
    """Return the index of each required feature, or ``len(available)`` if it is missing."""
    index_by_name = {name: index for index, name in enumerate(available)}
    return [index_by_name.get(name, len(available)) for name in required]


def align_features(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Reorder ``features`` to match ``names``, filling missing ones with 0 and dropping extras."""
    available = feature_names(df)
    element_exprs = (
        f"features[{available.index(name)}]" if name in available else "0D"
        for name in names
    )
    aligned = expr(f"array({', '.join(element_exprs)})")
    other_columns = [name for name in df.columns if name != "features"]
    return df.select(*other_columns, as_features(aligned, names))


class Scorer:
    """Executor-side callable that maps feature vectors to each bundle's probability of Good.

    Each bundle selects its features by name, fills missing ones with 0, and applies its own scaler.
    A probability is null if the feature vector is null, a selected value is infinite, or the result
    is NaN. With ``saturate``, a row that overflows is instead scaled down uniformly and rescored.
    """

    def __init__(
        self, names: Sequence[str], bundles: Sequence["Bundle"], saturate: bool = False
    ):
        self._width, self._saturate = len(names), saturate
        self._models = [
            (
                _get_feature_indices(names, b.feature_columns),
                b.scaler.mean,
                b.scaler.scale,
                b.network,
            )
            for b in bundles
        ]

    def __call__(self, features: pa.Array) -> pa.Array:
        is_valid = features.is_valid().to_numpy(zero_copy_only=False)
        matrix = np.pad(as_matrix(features, self._width), ((0, 0), (0, 1)))
        results = np.full((len(features), len(self._models)), np.nan)
        with np.errstate(all="ignore"):
            for model_index, (feature_indices, mean, scale, network) in enumerate(
                self._models
            ):
                inputs = matrix[:, feature_indices]
                logits = network.logits((inputs - mean) / scale)
                if self._saturate:
                    overflowed = ~np.isfinite(logits)
                    logits[overflowed] = network.logits(
                        _scale_without_overflow(inputs[overflowed], mean, scale)
                    )
                else:
                    logits[~np.isfinite(inputs).all(axis=1)] = np.nan
                results[is_valid, model_index] = sigmoid(logits)
        offsets = np.arange(len(features) + 1, dtype=np.int32) * len(self._models)
        return pa.ListArray.from_arrays(
            offsets, pa.array(results.ravel(), from_pandas=True)
        )


def _scale_without_overflow(
    values: np.ndarray, mean: Sequence[float], scale: Sequence[float]
) -> np.ndarray:
    """Standardize the inputs, rescaling each row by a single factor to preserve its direction."""

    def max_abs(rows: np.ndarray) -> np.ndarray:
        return np.abs(rows).max(axis=1, keepdims=True)

    values = np.nan_to_num(values)
    direction = (values / max_abs(values) - mean / max_abs(values)) / scale
    return direction / max_abs(direction) * _SATURATING_INPUT


def predict_probabilities(
    df: DataFrame, bundles: Sequence[Bundle], saturate: bool = False
) -> Column:
    """Return an array column with one probability per bundle, from a ``Scorer`` on ``features``."""
    scorer = Scorer(feature_names(df), bundles, saturate)

    def apply_bundles(features: pa.Array) -> pa.Array:
        return scorer(features)

    # Mark the UDF nondeterministic, or the optimizer re-evaluates it for each filter on its result.
    return arrow_udf(apply_bundles, ArrayType(DoubleType())).asNondeterministic()(
        "features"
    )


def score(df: DataFrame, bundle: Bundle | None, saturate: bool = True) -> DataFrame:
    """Add ``model_version``, ``probability_good`` and ``prediction``; all null without a bundle."""
    probability = (
        predict_probabilities(df, [bundle], saturate)[0] if bundle else lit(None)
    )
    return df.withColumns(
        {
            "model_version": lit(bundle and bundle.version).cast("long"),
            "probability_good": probability.cast("double"),
        }
    ).withColumn("prediction", predicted_label("probability_good"))


def score_with_bundles(
    df: DataFrame, bundles: Sequence[Bundle], saturate: bool = True
) -> DataFrame:
    """Like ``score``, but return one row per input row and bundle, computed in a single pass."""
    versions = typed_literal([bundle.version for bundle in bundles], "array<bigint>")
    return (
        df.withColumn("answers", predict_probabilities(df, bundles, saturate))
        .select("*", posexplode("answers").alias("bundle_no", "probability_good"))
        .withColumns(
            {
                "model_version": get(versions, "bundle_no"),
                "prediction": predicted_label("probability_good"),
            }
        )
        .drop("answers", "bundle_no")
    )
