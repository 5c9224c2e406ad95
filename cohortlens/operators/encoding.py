"""Feature preprocessing for enrolments: median imputation, one-hot encoding and standard scaling.

Each transformer is fitted with one aggregation and applied as a plain projection. It can be
saved and applied to later batches or streams without refitting.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import partial
from typing import Any, ClassVar, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_remove,
    avg,
    col,
    concat,
    count,
    expr,
    inline,
    lit,
    posexplode,
    posexplode_outer,
    size,
    stddev_pop,
    struct,
    transform,
    when,
)

from cohortlens import limits
from cohortlens.domain import CATEGORICAL_COLUMNS, NUMERIC_FEATURES
from cohortlens.functions.literals import double_array_literal, string_array_literal
from cohortlens.functions.numbers import zero_if_null
from cohortlens.functions.vectors import as_features, feature_names
from cohortlens.operators.frames import melt
from cohortlens.operators.quantiles import approx_quantile_aggs, exact_quantiles
from cohortlens.session import run_concurrently
from cohortlens.sources import files

# Maximum rank error of an approximate median, as a fraction of the number of values.
MEDIAN_ESTIMATE_ERROR = 0.001


class _JsonPersistable:
    """Mixin that persists fitted state as a single JSON file in a directory."""

    FILE_NAME: ClassVar[str]

    def save(self, spark: SparkSession, directory: str) -> None:
        """Save the fitted state, overwriting any existing file."""
        files.write_json(spark, f"{directory}/{self.FILE_NAME}", asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, directory: str) -> Self:
        """Load the state written by ``save``."""
        return cls(**files.read_json(spark, f"{directory}/{cls.FILE_NAME}"))


@dataclass(frozen=True)
class MedianImputer(_JsonPersistable):
    """Imputes nulls in each numeric feature with its fitted median."""

    FILE_NAME = "medians.json"

    fill_values: dict[str, float]

    @classmethod
    def fit(cls, df: DataFrame, numeric_cols: Sequence[str] = NUMERIC_FEATURES) -> Self:
        """Compute the exact median of each column, defaulting to 0 for all-null columns."""
        long_df = df.select(posexplode(array(*numeric_cols)).alias("position", "value"))
        medians = dict(
            exact_quantiles(long_df, ["position"], "value", {"median": 0.5}).collect()
        )
        return cls(
            {name: medians.get(index, 0.0) for index, name in enumerate(numeric_cols)}
        )

    def filled_count(self) -> Column:
        """Count the null numeric features in each row."""
        non_null_count = size(array_compact(array(*self.fill_values)))
        return len(self.fill_values) - non_null_count

    def fill(self, df: DataFrame) -> DataFrame:
        """Replace nulls with the fitted medians, coercing the numeric features to double."""
        return df.withColumns(
            {
                name: expr(f"coalesce({name}, double('{value!r}'))")
                for name, value in self.fill_values.items()
            }
        )


def estimate_medians(
    df: DataFrame, numeric_cols: Sequence[str] = NUMERIC_FEATURES
) -> DataFrame:
    """Compute ``present_count`` and an approximate median ``fill_value`` per ``measure`` in one pass."""

    def build_estimate(name: str) -> Column:
        (median,) = approx_quantile_aggs(name, {"median": 0.5}, MEDIAN_ESTIMATE_ERROR)
        return struct(
            lit(name).alias("measure"),
            count(name).alias("present_count"),
            zero_if_null(median).cast("double").alias("fill_value"),
        )

    estimates = array(*map(build_estimate, numeric_cols)).alias("estimates")
    return df.agg(estimates).select(inline("estimates"))


def count_levels(
    df: DataFrame, categorical_cols: Sequence[str] = CATEGORICAL_COLUMNS
) -> DataFrame:
    """Count ``enrolments`` by ``category`` and ``level``."""
    long_df = melt(df, [], categorical_cols, "category")
    return long_df.groupBy("category", col("value").alias("level")).agg(
        count("*").alias("enrolments")
    )


@dataclass(frozen=True)
class Vocabulary(_JsonPersistable):
    """Sorted levels of each categorical column, which define the one-hot feature names and order."""

    FILE_NAME = "vocabulary.json"

    levels: dict[str, list[str]]

    @classmethod
    def fit(
        cls, df: DataFrame, categorical_cols: Sequence[str] = CATEGORICAL_COLUMNS
    ) -> Self:
        """Collect the distinct non-null levels of each categorical column."""
        observed_levels = (
            count_levels(df, categorical_cols).dropna().select("category", "level")
        )
        levels = {category: [] for category in categorical_cols}
        for category, level in sorted(limits.LEVEL_LIMIT.collect(observed_levels)):
            levels[category].append(level)
        return cls(levels)

    @property
    def feature_names(self) -> list[str]:
        """Names of the one-hot features."""
        return [
            f"{name}_{level}"
            for name, levels in self.levels.items()
            for level in levels
        ]

    def indicators(self) -> Column:
        """One-hot encode all categorical columns. An unseen level gives all zeros for its column."""
        return concat(*map(self._one_hot, self.levels))

    def unseen_count(self) -> Column:
        """Count the categorical values in each row that are not in the vocabulary."""
        return len(self.levels) - size(array_remove(self.indicators(), 0))

    def _one_hot(self, category: str) -> Column:
        """Encode with ``transform``, since one expression per level exceeds JVM code size limits."""
        value = col(category)
        return transform(
            string_array_literal(self.levels[category]),
            lambda level: level.eqNullSafe(value).cast("int"),
        )


@dataclass(frozen=True)
class FeatureEncoder:
    """Builds enrolment feature vectors from a median imputer and a vocabulary."""

    medians: MedianImputer
    vocabulary: Vocabulary

    @classmethod
    def fit(cls, enrolments: DataFrame) -> Self:
        """Fit the imputer and vocabulary. The input is read twice, so it should be materialized."""
        fit_tasks = partial(MedianImputer.fit, enrolments), partial(
            Vocabulary.fit, enrolments
        )
        return cls(*run_concurrently(enrolments.sparkSession, *fit_tasks))

    @classmethod
    def load(cls, spark: SparkSession, directory: str) -> Self:
        """Load the state written by ``save``."""
        return cls(
            MedianImputer.load(spark, directory), Vocabulary.load(spark, directory)
        )

    def save(self, spark: SparkSession, directory: str) -> None:
        """Save the imputer and vocabulary to a directory."""
        self.medians.save(spark, directory)
        self.vocabulary.save(spark, directory)

    def encode(self, enrolments: DataFrame) -> DataFrame:
        """Impute numeric features, then add ``indicators`` and the assembled ``features`` vector."""
        numeric_cols = list(self.medians.fill_values)
        vector = concat(array(*numeric_cols), col("indicators").cast("array<double>"))
        return (
            self.medians.fill(enrolments)
            .withColumn("indicators", self.vocabulary.indicators())
            .select(
                "*", as_features(vector, numeric_cols + self.vocabulary.feature_names)
            )
        )


@dataclass(frozen=True)
class Scaler(_JsonPersistable):
    """Standardizes each feature using its mean and population standard deviation."""

    FILE_NAME = "feature_scaler.json"

    feature_columns: list[str]
    mean: list[float]
    scale: list[float]

    @classmethod
    def fit(cls, df: DataFrame) -> Self:
        """Fit on a ``features`` column. A constant feature gets scale 1."""
        return cls.fit_beside(df, lit(None))[0]

    @classmethod
    def fit_beside(cls, df: DataFrame, extra_agg: Column) -> tuple[Self, Any]:
        """Fit and compute ``extra_agg`` in the same pass. Its value is None for empty input."""
        names, extra_value = feature_names(df), None
        # Rounding error can shift the mean of a constant feature, so detect constants exactly.
        is_constant = F.min("value") == F.max("value")
        stddev = stddev_pop("value")
        # A non-outer explode adds a filter for empty arrays, which would recompute each vector.
        stats_df = (
            df.select("*", posexplode_outer("features").alias("position", "value"))
            .groupBy("position")
            .agg(
                when(is_constant, F.min("value")).otherwise(avg("value")).alias("mean"),
                when(is_constant | (stddev == 0), 1.0).otherwise(stddev).alias("scale"),
                extra_agg.alias("beside"),
            )
        )
        mean = [0.0] * len(names)
        scale = [1.0] * len(names)
        for row in stats_df.collect():
            mean[row.position], scale[row.position], extra_value = (
                row.mean,
                row.scale,
                row.beside,
            )
        return cls(names, mean, scale), extra_value

    def scaled(self) -> Column:
        """Return the standardized ``features`` column."""
        mean = double_array_literal(self.mean)
        scale = double_array_literal(self.scale)
        return transform(
            "features", lambda value, index: (value - mean[index]) / scale[index]
        )
