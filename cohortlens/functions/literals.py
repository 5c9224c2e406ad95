"""Complex-type literals for fitted state, rule lists and small reports."""

import json
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit


def typed_literal(value: Any, data_type: str) -> Column:
    """Build a single literal from a list or dict, avoiding ``F.lit``'s JVM call per element."""
    return from_json(lit(json.dumps(value)), data_type)


def string_array_literal(values: Sequence[str]) -> Column:
    """Build an ``array<string>`` literal."""
    return typed_literal(list(values), "array<string>")


def double_array_literal(values: Sequence[float]) -> Column:
    """Build an ``array<double>`` literal."""
    return typed_literal(list(values), "array<double>")


def create_literal_df(
    spark: SparkSession, rows: Sequence[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame without using a Python worker. Missing fields are null."""
    return spark.range(1, numPartitions=1).select(
        inline(typed_literal(list(rows), f"array<struct<{schema}>>"))
    )
