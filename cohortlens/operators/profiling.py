"""Data profiling: table shapes, frequencies, missing values, summary statistics and join coverage."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    avg,
    col,
    count,
    count_if,
    get,
    isnull,
    lit,
    posexplode,
    posexplode_outer,
    stddev_samp,
    try_divide,
    when,
)

from cohortlens.domain import AT_RISK, CATEGORICAL_COLUMNS, OUTCOME_LABELS
from cohortlens.functions.cleaning import is_missing, to_number
from cohortlens.functions.literals import create_literal_df, string_array_literal
from cohortlens.functions.numbers import zero_if_null, rounded_percent
from cohortlens.operators.enrolments import with_labels
from cohortlens.operators.frames import melt, union_all
from cohortlens.operators.quantiles import (
    QUARTILES,
    approx_quantile_aggs,
    exact_quantiles,
)

# Maximum rank error of an approximate quartile, as a fraction of the value count.
QUARTILE_ESTIMATE_ERROR = 0.01

_DISTRIBUTION_COLUMNS = ["mean", "std", "min_value", *QUARTILES, "max_value"]


def summarize_table_shapes(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``table_name``, ``row_count`` and ``column_count`` for each table."""
    return union_all(
        df.agg(
            lit(name).alias("table_name"),
            count("*").alias("row_count"),
            lit(len(df.columns)).alias("column_count"),
        )
        for name, df in tables.items()
    )


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the ``count`` of each distinct combination of values, excluding those with a null."""
    return df.dropna(subset=list(columns)).groupBy(*columns).count()


def count_non_null(
    df: DataFrame, columns: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Return ``position``, ``row_count`` and the non-null ``present_count`` per group and column."""
    non_null_counts = array(*(count(column) for column in columns))
    return (
        df.groupBy(*keys)
        .agg(count("*").alias("row_count"), non_null_counts.alias("present"))
        .select(
            *keys, "row_count", posexplode("present").alias("position", "present_count")
        )
        .withColumns(
            {
                "column_name": get(string_array_literal(columns), "position"),
                "missing_count": col("row_count") - col("present_count"),
                "position": col("position") + 1,
            }
        )
    )


def summarize_missing_values(
    df: DataFrame, columns: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Return ``missing_count`` and ``missing_percent`` for each group and column that has nulls."""
    return (
        count_non_null(df, columns, keys)
        .filter("missing_count > 0")
        .withColumn("missing_percent", rounded_percent("missing_count", "row_count"))
    )


def _summary_aggregates() -> list[Column]:
    return [
        count("value").alias("value_count"),
        count_if(isnull("value")).alias("missing_count"),
        avg("value").alias("mean"),
        stddev_samp("value").alias("std"),
        F.min("value").cast("double").alias("min_value"),
        F.max("value").cast("double").alias("max_value"),
    ]


def describe(
    df: DataFrame, columns: Sequence[str], keys: Sequence[str] = (), exact: bool = True
) -> DataFrame:
    """Compute counts, mean, sample stddev, min, max and quartiles per group and ``column_name``.

    Exact quartiles need a second pass over the data; approximate ones are computed in the first.
    """
    group_keys = [*keys, "column_name"]
    melted = melt(df, keys, columns, "column_name")
    if exact:
        quartiles = exact_quantiles(melted, group_keys, "value", QUARTILES)
        stats = (
            melted.groupBy(*group_keys)
            .agg(*_summary_aggregates())
            .join(quartiles, group_keys, "left")
        )
    else:
        quartile_aggs = approx_quantile_aggs(
            "value", QUARTILES, QUARTILE_ESTIMATE_ERROR
        )
        stats = melted.groupBy(*group_keys).agg(*_summary_aggregates(), *quartile_aggs)
    return stats.select(
        *group_keys, "value_count", "missing_count", *_DISTRIBUTION_COLUMNS
    )


def profile_cells(table: DataFrame, header: Sequence[str]) -> DataFrame:
    """Compute row count, missing count, min, max and sum per column of a text table of ``cells`` arrays."""
    number = col("number")
    stats = (
        table.select(posexplode_outer("cells").alias("place", "cell"))
        .withColumn("number", to_number("cell"))
        .groupBy((col("place") + 1).alias("position"))
        .agg(
            count("*").alias("row_count"),
            count_if(number.isNull() & is_missing("cell")).alias("missing_count"),
            F.min(number).alias("min_value"),
            F.max(number).alias("max_value"),
            F.sum(number).alias("value_sum"),
        )
    )
    columns = [
        {"position": position, "column_name": name}
        for position, name in enumerate(header, 1)
    ]
    return (
        create_literal_df(
            table.sparkSession, columns, "position int, column_name string"
        )
        .join(stats, "position", "left")
        .fillna(0, subset=["row_count", "missing_count"])
    )


def unpivot_categories(enrolments: DataFrame, id_columns: Sequence[str]) -> DataFrame:
    """Unpivot the categorical columns to one row per enrolment and ``category``, with its ``level``."""
    return melt(
        enrolments, id_columns, CATEGORICAL_COLUMNS, "category"
    ).withColumnRenamed("value", "level")


def count_outcomes(student_info: DataFrame) -> DataFrame:
    """Count final results and compute the at-risk share for each category and level."""
    levels = unpivot_categories(
        with_labels(student_info), ["final_result", "target_label"]
    )
    at_risk_count = count_if(col("target_label") == AT_RISK)
    return levels.groupBy("category", "level").agg(
        count("*").alias("enrolments"),
        *(
            count_if(col("final_result") == outcome).alias(f"{outcome.lower()}_count")
            for outcome in OUTCOME_LABELS
        ),
        count_if(isnull("target_label")).alias("unlabelled_count"),
        try_divide(at_risk_count, count("target_label")).alias("at_risk_share"),
    )


def audit_join(
    source: DataFrame, target: DataFrame, join_key: Sequence[str]
) -> DataFrame:
    """Return one row counting the matched, unmatched and null-key source rows in a join.

    The join key must be unique in the target. The source is pre-aggregated by key, so neither
    hot keys nor null keys skew the join.
    """
    key_counts = source.groupBy(*join_key).agg(count("*").alias("copies"))
    joined = key_counts.join(
        target.select(*join_key, lit(True).alias("found")), list(join_key), "left"
    )
    has_null_key = array_contains(array(*map(isnull, join_key)), True)
    is_unmatched = ~has_null_key & isnull("found")

    def count_rows_where(condition: Column) -> Column:
        return zero_if_null(F.sum(when(condition, col("copies"))))

    return joined.agg(
        zero_if_null(F.sum("copies")).alias("source_rows"),
        count_rows_where(has_null_key).alias("null_key_rows"),
        count_rows_where(col("found")).alias("matched_rows"),
        count_rows_where(is_unmatched).alias("unmatched_rows"),
        count_if(is_unmatched).alias("unmatched_keys"),
    )
