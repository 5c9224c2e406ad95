"""Exact quantiles computed without collecting a group's values in a single task."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    floor,
    get,
    lit,
    log2,
    percentile_approx,
    signum,
    when,
)

from cohortlens.operators.frames import running_aggregate

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}

_BUCKETS_PER_DOUBLING = 16_384
_MIN_EXPONENT = -1075


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], column: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute linearly interpolated quantiles of each group's finite values, one column per quantile.

    Spark's ``percentile`` holds all distinct values of a group in one buffer. This function instead
    counts each distinct value and assigns it to a narrow bucket. Cumulative bucket sizes identify
    the few buckets that contain the target ranks, and only their values are sorted.
    Keys must not be null. Groups without values are omitted.
    """
    bucket_key = [*keys, "band"]
    value_counts = (
        df.select(*keys, col(column).cast("double").alias("value"))
        .filter(col("value").isNotNull())
        .groupBy(*keys, "value")
        .agg(count("*").alias("copies"))
        .withColumn("band", _value_bucket(col("value")))
    )
    buckets = (
        value_counts.groupBy(*bucket_key)
        .agg(F.sum("copies").alias("size"))
        .withColumns(
            {
                "below": running_aggregate(F.sum("size"), keys, "band") - col("size"),
                "last_rank": F.sum("size").over(Window.partitionBy(*keys)) - 1,
            }
        )
    )
    ranks = {name: col("last_rank") * quantile for name, quantile in quantiles.items()}
    lower = col("below") - 1
    upper = col("below") + col("size")
    target_buckets = buckets.filter(
        reduce(or_, ((rank > lower) & (rank < upper) for rank in ranks.values()))
    )
    return (
        value_counts.join(target_buckets, bucket_key)
        .withColumn(
            "through",
            col("below") + running_aggregate(F.sum("copies"), bucket_key, "value"),
        )
        .groupBy(*keys, "last_rank")
        .agg(*(_interpolate_at_rank(rank).alias(name) for name, rank in ranks.items()))
        .drop("last_rank")
    )


def _value_bucket(value: Column) -> Column:
    """Map a value to a non-decreasing log-scale bucket index. Relative bucket width is 0.004%."""
    magnitude = ceil((log2(F.abs(value)) - _MIN_EXPONENT) * _BUCKETS_PER_DOUBLING)
    return coalesce(signum(value).cast("long") * magnitude, lit(0))


def _interpolate_at_rank(rank: Column) -> Column:
    """Interpolate the value at a fractional rank, using the cumulative counts in ``through``."""
    cumulative_count = col("through")
    value = col("value")
    lower = F.min(when(cumulative_count > floor(rank), value))
    upper = F.min(when(cumulative_count > ceil(rank), value))
    fraction = rank - floor(rank)
    return when(lower == upper, lower).otherwise(
        lower * (1 - fraction) + upper * fraction
    )


def approx_quantile_aggs(
    column: str, quantiles: Mapping[str, float], relative_error: float
) -> list[Column]:
    """Return aggregates that approximate quantiles in one pass, within ``relative_error`` in rank.

    They share one sketch, whose accuracy is five times higher than requested because merging the
    sketches of many tasks adds some error.
    """
    sketch = percentile_approx(
        column, list(quantiles.values()), round(5 / relative_error)
    )
    return [
        get(sketch, position).alias(name) for position, name in enumerate(quantiles)
    ]
