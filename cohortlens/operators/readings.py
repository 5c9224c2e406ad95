"""Time series operators for scraped metrics.

A reading is the maximum finite value among the samples of one series, instance and timestamp.
No operator here sorts a whole series in one task, however long or dense it is.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnull,
    lead,
    least,
    lit,
    max_by,
    min_by,
    sequence,
    struct,
    try_divide,
    when,
)

from cohortlens.functions.numbers import is_finite
from cohortlens.functions.times import (
    SECONDS_PER_DAY,
    SECONDS_PER_FIVE_MINUTES,
    MICROS_PER_SECOND,
    SECONDS_PER_MINUTE,
    ceil_step,
    floor_step,
    micros_between,
    add_seconds,
    step_time,
    window_start,
)

SERIES_KEY = ["series", "instance"]

# How long the latest reading of a series remains valid before it is considered stale.
LOOKBACK_SECONDS = 600
# The longest interval between consecutive readings that is not reported as a gap.
MAX_GAP_SECONDS = 30
HEALTH_SERIES = ("api_up", "model_artifact_ready")
COUNTER_SUFFIX = "_total"

_SLICE_SECONDS = 15 * SECONDS_PER_MINUTE


def filter_valid_samples(samples: DataFrame) -> DataFrame:
    """Keep only the samples with a finite value."""
    return samples.filter(is_finite("value"))


def readings(samples: DataFrame) -> DataFrame:
    """Deduplicate samples to the maximum finite ``value`` per series, instance and ``ts``."""
    return (
        filter_valid_samples(samples)
        .groupBy(*SERIES_KEY, "ts")
        .agg(F.max("value").alias("value"))
    )


def latest_reading_aggs() -> list[Column]:
    """Return aggregates over valid samples for the ``ts`` and ``value`` of the latest reading.

    Spark uses a sort-based aggregation for these, which is fastest with a time step as the first key.
    """
    latest = F.max(struct("ts", "value"))
    return [latest["ts"].alias("ts"), latest["value"].alias("value")]


def get_latest_values(samples: DataFrame) -> DataFrame:
    """Return the latest reading and first timestamp per series and instance. Supports streaming."""
    return (
        filter_valid_samples(samples)
        .groupBy(*SERIES_KEY)
        .agg(*latest_reading_aggs(), F.min("ts").alias("first_ts"))
        .select(*SERIES_KEY, "value", col("ts").alias("sample_ts"), "first_ts")
    )


def latest_ts_subquery(samples: DataFrame) -> Column:
    """Return the latest sample timestamp as a scalar subquery."""
    return samples.agg(F.max("ts")).scalar()


def with_lead_columns(df: DataFrame, slice_seconds: int = _SLICE_SECONDS) -> DataFrame:
    """Add the next row of the same series and instance, ordered by ``ts``, as ``next_`` columns.

    A window partitioned only by series would send a large series to a single task. To avoid that
    skew, ``lead`` runs within time slices, and the last row of each slice is linked to the first
    row of the next through a boundary table with one row per slice.
    """
    columns = [name for name in df.columns if name not in SERIES_KEY]
    sliced = df.withColumn("slice", floor_step("ts", slice_seconds))
    slice_window = Window.partitionBy(*SERIES_KEY, "slice").orderBy("ts")
    within_slice = sliced.select(
        *SERIES_KEY,
        *columns,
        *(lead(name).over(slice_window).alias(f"next_{name}") for name in columns),
    )
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("slice")
    slice_bounds = sliced.groupBy(*SERIES_KEY, "slice").agg(
        *(max_by(name, "ts").alias(f"last_{name}") for name in columns),
        *(min_by(name, "ts").alias(f"first_{name}") for name in columns),
    )
    boundary_rows = slice_bounds.select(
        *SERIES_KEY,
        *(col(f"last_{name}").alias(name) for name in columns),
        *(
            lead(f"first_{name}").over(series_window).alias(f"next_{name}")
            for name in columns
        ),
    )
    return within_slice.filter("next_ts IS NOT NULL").unionByName(boundary_rows)


def resample_forward_fill(
    samples: DataFrame,
    step_seconds: int = SECONDS_PER_MINUTE,
    lookback_seconds: int = LOOKBACK_SECONDS,
) -> DataFrame:
    """Resample each series to a regular grid, forward-filling the latest reading until it is stale."""
    latest_per_step = (
        filter_valid_samples(samples)
        .groupBy(ceil_step("ts", step_seconds).alias("step"), *SERIES_KEY)
        .agg(*latest_reading_aggs())
    )
    last_step = least(
        col("next_step") - 1,
        ceil_step(add_seconds("ts", lookback_seconds), step_seconds) - 1,
        floor_step(latest_ts_subquery(samples), step_seconds),
    )
    return (
        with_lead_columns(latest_per_step, SECONDS_PER_DAY)
        .withColumn("last_step", last_step)
        .filter("step <= last_step")
        .withColumn("step", explode(sequence("step", "last_step")))
        .select(
            *SERIES_KEY,
            step_time("step", step_seconds).alias("step_time"),
            "value",
            col("ts").alias("sample_ts"),
        )
    )


def find_gaps(
    samples: DataFrame,
    max_gap_seconds: int = MAX_GAP_SECONDS,
    lookback_seconds: int = LOOKBACK_SECONDS,
) -> DataFrame:
    """Find the gaps longer than ``max_gap_seconds`` in each series, including any that is still open.

    No such gap fits inside a window of ``max_gap_seconds``, so only the first and last
    reading of each window are shuffled.
    """
    window_bounds = (
        filter_valid_samples(samples)
        .groupBy(*SERIES_KEY, floor_step("ts", max_gap_seconds).alias("window"))
        .agg(F.min("ts").alias("ts"), F.max("ts").alias("gap_start"))
        .drop("window")
    )
    gap_micros = micros_between("gap_start", "gap_end")
    return (
        with_lead_columns(window_bounds, SECONDS_PER_DAY)
        .withColumn("gap_end", coalesce("next_ts", latest_ts_subquery(samples)))
        .filter(gap_micros > max_gap_seconds * MICROS_PER_SECOND)
        .select(
            *SERIES_KEY,
            "gap_start",
            "gap_end",
            (gap_micros / MICROS_PER_SECOND).alias("gap_seconds"),
            isnull("next_ts").alias("is_open"),
            (gap_micros > lookback_seconds * MICROS_PER_SECOND).alias(
                "exceeds_lookback"
            ),
        )
    )


def compute_counter_increase(
    samples: DataFrame, window_seconds: int = SECONDS_PER_FIVE_MINUTES
) -> DataFrame:
    """Compute each cumulative counter's increase per window, treating a decrease as a reset to 0."""
    value = col("value")
    next_value = col("next_value")
    is_reset = next_value < value
    increase = F.sum(when(is_reset, next_value).otherwise(next_value - value))
    return (
        with_lead_columns(
            readings(samples.filter(col("series").endswith(COUNTER_SUFFIX)))
        )
        .filter("next_ts IS NOT NULL")
        .groupBy(
            *SERIES_KEY, window_start("next_ts", window_seconds).alias("window_start")
        )
        .agg(
            count("*").alias("step_count"),
            count_if(is_reset).alias("reset_count"),
            increase.alias("increase"),
            (increase / window_seconds).alias("rate_per_second"),
        )
    )


def availability(
    samples: DataFrame,
    series: Sequence[str] = HEALTH_SERIES,
    lookback_seconds: int = LOOKBACK_SECONDS,
) -> DataFrame:
    """Compute uptime, downtime, unknown time and the outage count for each health gauge."""
    intervals = with_lead_columns(
        readings(samples.filter(col("series").isin(*series)))
    ).withColumn(
        "reign", micros_between("ts", coalesce("next_ts", latest_ts_subquery(samples)))
    )
    is_down = col("value") < 1
    known_micros = least("reign", lit(lookback_seconds * MICROS_PER_SECOND))
    up_micros = F.sum(when(is_down, 0).otherwise(known_micros))
    down_micros = F.sum(when(is_down, known_micros).otherwise(0))
    starts_down = min_by(is_down, "ts").cast("int")
    return intervals.groupBy(*SERIES_KEY).agg(
        (up_micros / MICROS_PER_SECOND).alias("up_seconds"),
        (down_micros / MICROS_PER_SECOND).alias("down_seconds"),
        (F.sum(col("reign") - known_micros) / MICROS_PER_SECOND).alias(
            "unknown_seconds"
        ),
        try_divide(up_micros, up_micros + down_micros).alias("availability"),
        (count_if(~is_down & (col("next_value") < 1)) + starts_down).alias("outages"),
    )


def rollups(
    samples: DataFrame, window_seconds: int = SECONDS_PER_FIVE_MINUTES
) -> DataFrame:
    """Compute the count, min, mean, max and last reading of each series per window."""
    return (
        readings(samples)
        .groupBy(*SERIES_KEY, window_start("ts", window_seconds).alias("window_start"))
        .agg(
            count("*").alias("reading_count"),
            F.min("value").alias("min_value"),
            avg("value").alias("mean_value"),
            F.max("value").alias("max_value"),
            F.max("ts").alias("last_ts"),
            max_by("value", "ts").alias("last_value"),
        )
    )
