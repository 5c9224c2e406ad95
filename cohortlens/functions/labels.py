"""Convert between final results, class labels, numeric targets and predicted probabilities."""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import create_map, lit, try_element_at, when

from cohortlens.domain import (
    AT_RISK,
    CLASS_LABELS,
    DECISION_THRESHOLD,
    GOOD,
    OUTCOME_LABELS,
)
from cohortlens.functions import ColumnOrName, as_column


def map_values(column: ColumnOrName, mapping: Mapping[Any, Any]) -> Column:
    """Look up each value in a small mapping, returning null for missing keys."""
    entries = [lit(item) for entry in mapping.items() for item in entry]
    return try_element_at(create_map(*entries), column)


def outcome_label(final_result: ColumnOrName) -> Column:
    """Map a final result to Good or At_Risk, or to null if it is unrecognised."""
    return map_values(final_result, OUTCOME_LABELS)


def label_target(label: ColumnOrName) -> Column:
    """Encode a class label as its numeric target."""
    return map_values(label, {name: target for target, name in enumerate(CLASS_LABELS)})


def target_label(target: ColumnOrName) -> Column:
    """Decode a numeric target to its class label."""
    return map_values(target, dict(enumerate(CLASS_LABELS)))


def predicted_label(
    probability: ColumnOrName, threshold: float = DECISION_THRESHOLD
) -> Column:
    """Return Good at or above the threshold, At_Risk below it, and null for a null probability."""
    probability = as_column(probability)
    return when(probability >= threshold, GOOD).when(probability < threshold, AT_RISK)
