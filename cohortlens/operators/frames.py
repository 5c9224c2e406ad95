"""General-purpose DataFrame helpers."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import array, get, posexplode, row_number

from cohortlens.functions import ColumnOrName
from cohortlens.functions.literals import string_array_literal


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching by name."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def melt(
    df: DataFrame, id_cols: Sequence[str], value_cols: Sequence[str], var_name: str
) -> DataFrame:
    """Unpivot ``value_cols`` to long format: ``id_cols``, the source column name and ``value``."""
    long_df = df.select(
        *id_cols, posexplode(array(*value_cols)).alias("position", "value")
    )
    return long_df.select(
        *id_cols,
        get(string_array_literal(value_cols), "position").alias(var_name),
        "value"
    )


def running_aggregate(
    aggregate: Column, keys: Sequence[str], order_by: ColumnOrName
) -> Column:
    """Apply an aggregate over the current row and all preceding rows of its window partition.

    Each partition is sorted by a single task, so use this on data already aggregated by period.
    """
    cumulative_window = (
        Window.partitionBy(*keys)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return aggregate.over(cumulative_window)


def top_k(df: DataFrame, order_by: Sequence[ColumnOrName], k: int) -> DataFrame:
    """Return the top ``k`` rows with their ``position``. Each task emits at most ``k`` rows."""
    top_df = df.orderBy(*order_by).limit(k)
    return top_df.select(
        row_number().over(Window.orderBy(*order_by)).alias("position"), "*"
    )
