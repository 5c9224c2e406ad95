import math

import pytest
from pyspark.sql.functions import lit, timestamp_micros

from cohortlens.functions.cleaning import NULL_MARKERS, text_or_null, to_number
from cohortlens.functions.labels import (
    label_target,
    outcome_label,
    predicted_label,
    target_label,
)
from cohortlens.functions.literals import double_array_literal, string_array_literal
from cohortlens.functions.numbers import rounded_percent, safe_ratio
from cohortlens.functions.times import ceil_step, course_week, floor_step
from cohortlens.session import scoped_settings
from tests.support import make_df


def apply(spark, function, values, data_type):
    df = make_df(spark, list(enumerate(values)), f"n int, x {data_type}")
    return [result for _, result in sorted(df.select("n", function("x")).collect())]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_to_number_parses_only_finite_decimal_strings(spark, ansi):
    numbers = {
        "14": 14,
        " 14 ": 14,
        "+14": 14,
        "14.": 14,
        ".5": 0.5,
        "-1.5E2": -150,
        "007": 7,
        "12345678901": 12345678901,
    }
    invalid = [
        None,
        "",
        " ",
        "1d",
        "7f",
        "12,5",
        "0x1A",
        "inf",
        "Infinity",
        "NaN",
        "1e999",
        "1e",
        "１２",
        "3 4",
        "-",
        ".",
        "--1",
        "7\n",
        "\t7",
        "1_0",
    ]
    with scoped_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        actual = apply(spark, to_number, [*numbers, *invalid], "string")
    assert actual == [*numbers.values(), *[None] * len(invalid)]


def test_to_number_normalizes_negative_zero(spark):
    assert math.copysign(1, apply(spark, to_number, ["-0.0"], "string")[0]) == 1


def test_null_markers_require_exact_match(spark):
    non_markers = ["na", " ?", "none", "Unknown"]
    actual = apply(spark, text_or_null, [*non_markers, *NULL_MARKERS, None], "string")
    assert actual == [*non_markers, *[None] * (len(NULL_MARKERS) + 1)]


def test_outcome_label_and_target_mappings(spark):
    outcomes = ["Pass", "Distinction", "Fail", "Withdrawn", "pass", None]
    labels = apply(spark, outcome_label, outcomes, "string")
    assert labels == ["Good", "Good", "At_Risk", "At_Risk", None, None]
    assert apply(spark, label_target, labels, "string") == [1, 1, 0, 0, None, None]
    assert apply(spark, target_label, [0, 1, 2], "int") == ["At_Risk", "Good", None]


def test_predicted_label_threshold_is_inclusive(spark):
    actual = apply(
        spark, predicted_label, [0.5, math.nextafter(0.5, 0), None], "double"
    )
    assert actual == ["Good", "At_Risk", None]


def test_rounded_percent_rounds_half_to_even(spark):
    actual = apply(
        spark, lambda x: rounded_percent(x, lit(4000)), [1, 3, 5, 7, 4000], "long"
    )
    assert actual == [0.02, 0.08, 0.12, 0.18, 100.0]


def test_safe_ratio_returns_zero_for_zero_denominator(spark):
    assert apply(spark, lambda x: safe_ratio(lit(3), x), [0, 2], "long") == [0.0, 1.5]


def test_time_bucketing_is_exact_before_and_after_epoch(spark):
    micros = [-5_000_001, -1, 0, 1, 5_000_000]

    def compute_steps(function):
        return apply(spark, lambda x: function(timestamp_micros(x), 5), micros, "long")

    assert compute_steps(floor_step) == [-2, -1, 0, 0, 1]
    assert compute_steps(ceil_step) == [-1, 0, 0, 1, 1]
    assert apply(spark, course_week, [-8.0, -1.0, 0.0, 6.5, 7.0], "double") == [
        -2,
        -1,
        0,
        0,
        1,
    ]


def test_array_literals_round_trip(spark):
    names = ['a"b', "c\\d\n", "é😀", "${x}"]
    numbers = [0.1, 1 / 3, 5e-324, -1.7e308]
    assert list(
        spark.range(1)
        .select(string_array_literal(names), double_array_literal(numbers))
        .first()
    ) == [names, numbers]
