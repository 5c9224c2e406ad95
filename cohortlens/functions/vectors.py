"""Helpers for the ``features`` column, an array of doubles with feature names in its metadata.

Feature names are derived from the data and may differ only in case or whitespace, so they cannot
be used as column names. The metadata is preserved by projections, checkpoints and Parquet files.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame


def as_features(values: Column, names: Sequence[str]) -> Column:
    """Alias an array column as ``features`` and attach the feature names as metadata."""
    return values.alias("features", metadata={"feature_names": list(names)})


def feature_names(df: DataFrame) -> list[str]:
    """Return the ordered feature names from the ``features`` column's metadata."""
    return df.schema["features"].metadata["feature_names"]
