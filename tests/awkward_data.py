"""Synthetic school and scoring service tables covering dirty data and edge cases."""

import json
import math
import random
from itertools import pairwise

from cohortlens.domain import CLASS_LABELS, NUMERIC_FEATURES
from tests.support import ts_at

COURSES = [
    ("ART", "2023A"),
    ("ART", "2024A"),
    ("NA", "2023A"),
    ("BIO", "2023B"),
    ("NEW", "2024A"),
]
REGIONS = [
    "North",
    "north",
    "North ",
    '"Old" Port, St. Ives',
    "Île `d'Or`",
    "a\\b\nc",
    "?",
    None,
]
INVALID_NUMBERS = [
    None,
    "?",
    "",
    "NaN",
    "1d",
    "12,5",
    "0x1A",
    "inf",
    "1e999",
    "１２",
    "3 4",
    "-",
    "7\n",
    "\t7",
]
RESOURCE_TYPES = ["page", "forum", "?", "quiz"]
EDGE_CASE_LATENCIES = [0.1, 0.005, 12.0, -1.0, math.inf, math.nan, None]
FEATURES = [
    *NUMERIC_FEATURES,
    "gender_F",
    "gender_f",
    "region_North ",
    "region_Atlantis",
    "code_module_NA",
]

EDGE_CASE_BODIES = [
    None,
    "",
    "null",
    '{"features": {"studied_credits": 6',
    "{'features': {}}",
    '[{"features": {}}]',
    '{"features": {}} and more',
    '{"features": {"a": NaN}}',
    '{"Features": {}}',
    '{"features": [1]}',
    '{"features": {}}',
    '{"features": {"gender_F": null, "b": [1], "A": "x"}}',
    '{"features": {"studied_credits": 1e999}}',
    '{"features": {"unknown": -1e999, "gender_F": "true"}}',
    '{"features": {"studied_credits": "x", "studied_\\u0063redits": "6e1"}}',
]


def make_bundle_row(
    version: int, feature_names: list[str], layer_sizes: tuple[int, ...] = (6, 4, 1)
) -> dict:
    rng = random.Random(version)
    return {
        "model_version": version,
        "feature_columns": feature_names,
        "scaler": {
            "mean": [rng.uniform(0, 30) for _ in feature_names],
            "scale": [rng.uniform(20, 60) for _ in feature_names],
        },
        "layers": [
            {
                "weights": [
                    [rng.gauss(0, 0.5) for _ in range(units)] for _ in range(inputs)
                ],
                "bias": [rng.gauss(0, 0.2) for _ in range(units)],
            }
            for inputs, units in pairwise((len(feature_names), *layer_sizes))
        ],
        "class_labels": CLASS_LABELS,
    }


def make_rule_row(
    rule_id,
    series,
    comparator,
    threshold,
    pending_seconds,
    lookback_seconds,
    no_data_state,
    paused=False,
):
    title = f"Rule {rule_id}"
    return (
        rule_id,
        title,
        series,
        comparator,
        threshold,
        pending_seconds,
        lookback_seconds,
        no_data_state,
        "warning",
        paused,
    )


def make_run_row(
    run_id, experiment, start_second, learning_rate, f1_score, losses
) -> dict:
    return {
        "run_id": run_id,
        "experiment": experiment,
        "run_name": "sweep",
        "started_at": ts_at(start_second),
        "params": learning_rate
        and dict(learning_rate=learning_rate, hidden_units=8, dropout=0.0),
        "metrics": None if f1_score is None else {"f1_score": f1_score, "recall": 0.5},
        "history": losses
        and [{"epoch": epoch, "val_loss": loss} for epoch, loss in losses],
    }


def make_early_warning_row(version: int, cutoff_day: int | None) -> dict:
    levels = [
        ("code_module", "ART"),
        ("gender", "f"),
        ("region", "Moon"),
        ("region", "Unknown"),
    ]
    return {
        **make_bundle_row(version, [*NUMERIC_FEATURES, *map("_".join, levels)]),
        "cutoff_day": cutoff_day,
        "medians": [
            dict(measure=m, fill_value=n * 1.5)
            for n, m in enumerate(NUMERIC_FEATURES[::-1])
        ],
        "levels": [
            {"category": category, "level": level} for category, level in levels
        ],
    }


def _generate_training_tables(rng: random.Random) -> dict[str, list]:
    def random_losses() -> list | None:
        epochs = [1, 2, 3, None]
        values = [0.3, 0.4, math.nan, None]
        entries = [(rng.choice(epochs), rng.choice(values)) for _ in range(3)]
        return rng.choice([entries] * 4 + [[], None])

    runs = [
        make_run_row(
            run_id,
            rng.choice(["é", "e\u0301", "É", "é ", "big", "big"]),
            rng.randrange(3),
            rng.choice([0.1, 0.1, 0.01, math.inf, None]),
            rng.choice([0.0, 0.61, 0.7, 0.7, math.nan, math.inf, None]),
            random_losses(),
        )
        for run_id in rng.sample(range(1000), 120)
    ]
    return {
        "training_runs": [
            *runs,
            *runs[:9],
            make_run_row(-1, "unscored", 0, 0.5, None, None),
        ],
        "early_warning_bundles": [
            make_early_warning_row(1, 10),
            make_early_warning_row(2, 45),
            make_early_warning_row(3, None),
            make_early_warning_row(4, 30)
            | {"medians": [{"measure": "studied_credits"}]},
            make_early_warning_row(5, 30) | {"levels": [None]},
            make_early_warning_row(6, 30) | {"layers": None},
        ],
    }


def _generate_school_tables(rng: random.Random) -> dict[str, list]:
    def random_number(low: int, high: int) -> str | None:
        value = rng.randint(low, high)
        variant_draw = rng.random()
        if variant_draw < 0.12:
            return rng.choice(INVALID_NUMBERS)
        variants = [
            f" {value} ",
            f"{value:+}",
            f"{value}.",
            f"{value}e0",
            f"{value}.5",
            "-0",
        ]
        return rng.choice(variants) if variant_draw < 0.3 else str(value)

    keys = sorted(
        {(*rng.choice(COURSES), 2**33 + rng.randrange(60)) for _ in range(150)}
    )
    results = ["Pass", "Distinction", "Fail", "Withdrawn"] * 4 + [
        "pass",
        "Fail ",
        "NA",
        None,
    ]
    assessments = [
        (
            n,
            *COURSES[n % 5],
            "essay",
            random_number(10, 90),
            "0" if n % 5 == 3 else random_number(0, 40),
        )
        for n in range(15)
    ]
    unmatched_keys = [
        (None, "2023A", 1),
        ("art", "2023A", keys[0][2]),
        ("ART", "2023A", None),
    ]
    click_keys = keys[10:] + unmatched_keys + [keys[20]] * 60
    clicks = [
        (
            *rng.choice(click_keys),
            rng.choice([1, 2, 3, 9, None]),
            random_number(-70, 140),
            random_number(-1, 9),
            rng.choice([1, 2, 5]),
        )
        for _ in range(1500)
    ]
    submissions = [
        (
            rng.choice([*range(17), None]),
            rng.choice(keys + unmatched_keys)[2],
            random_number(0, 100),
            random_number(0, 1),
            rng.choice([random_number(0, 100)] * 20 + ['see "note",\nline two']),
            rng.choice([1, 2, 5]),
        )
        for _ in range(600)
    ]
    return {
        "courses": [
            (*course, random_number(200, 270))
            for course in [*COURSES[1:], ("OLD", "2020A")]
        ],
        "assessments": [*assessments, (15, None, "2023A", "final", None, "100")],
        "vle": [
            (n, *COURSES[0], resource_type, None, "3")
            for n, resource_type in enumerate(RESOURCE_TYPES)
        ],
        "student_info": [
            (
                *key,
                rng.choice(["F", "M", "f"]),
                rng.choice(REGIONS),
                rng.choice(["School", "Unknown", "n/a"]),
                rng.choice(["0-15%", "40", ""]),
                rng.choice(["16-29", "50<="]),
                random_number(0, 3),
                random_number(30, 120),
                rng.choice("NY"),
                rng.choice(results),
            )
            for key in keys
        ],
        "student_registration": [
            (*key, random_number(-90, 5), None)
            for key in [*keys[5:], ("ART", "2023A", 7)]
        ],
        "student_assessment": submissions + submissions[:30],
        "student_vle": [*clicks, *clicks[:100], (*keys[3], 1, "?", "4", 2)],
    }


def _generate_service_tables(
    rng: random.Random, enrolments: list[tuple]
) -> dict[str, list]:
    def random_body() -> str:
        names = rng.sample([*FEATURES, "Studied_Credits", "extra"], rng.randint(3, 20))
        features = {name: rng.choice([True, rng.uniform(-9, 200)]) for name in names}
        return json.dumps({"features": features})

    bodies = EDGE_CASE_BODIES + [random_body() for _ in range(60)]
    requests = [
        (n, ts_at(rng.uniform(-4000, 4000)), body) for n, body in enumerate(bodies)
    ]
    enrolment_keys = [row[:3] for row in enrolments] + [
        (None, None, None),
        ("ART", "2023A", 5),
    ]
    request_log = []
    for request_id in range(500):
        request_time = rng.choice(
            [rng.uniform(-4000, 4500), rng.randrange(-4000, 4500, 5)]
        )
        request_log.append(
            (
                request_id,
                ts_at(request_time),
                ts_at(request_time + rng.choice([1, 1, 1, 900, 5000])),
                rng.choice("aaabcd"),
                rng.choice(["success"] * 6 + ["error", "rejected", "Success"]),
                rng.choice(CLASS_LABELS * 4 + ["good", None]),
                rng.choice([rng.random()] * 6 + [math.nan, None]),
                rng.choice([rng.expovariate(5)] * 6 + EDGE_CASE_LATENCIES),
                *rng.choice(enrolment_keys),
            )
        )
    null_weight_bundle = make_bundle_row(9, FEATURES)
    null_weight_bundle["layers"][1]["weights"][2][0] = None
    return {
        "model_bundles": [
            make_bundle_row(1, NUMERIC_FEATURES, (1,)),
            make_bundle_row(2, FEATURES[5:], (5, 4, 3, 1)),
            {
                **make_bundle_row(3, FEATURES),
                "feature_columns": ["a", None],
                "scaler": {"mean": [1.0]},
            },
            make_bundle_row(4, FEATURES[::-1]),
            {"model_version": 7},
            null_weight_bundle,
        ],
        "prediction_requests": requests + requests[10:25],
        "request_log": request_log + request_log[:40],
    }


def generate_edge_case_samples(rng: random.Random) -> list[tuple]:
    levels_by_series = {
        "api_up": [0, 1, 1],
        "memory": [50, 80, 85, 95],
        "cpu_total": [0, 9],
    }
    samples = [(ts_at(4001.5), "memory", "newcomer", None, ts_at(4002))]
    for instance, start, end in [
        ("a", -4000, 4000),
        ("b", -1234.567, 900),
        ("c", 2000, 3990),
    ]:
        for series, levels in levels_by_series.items():
            event_time = start + rng.choice([0, 0, 700])
            level = levels[0]
            while event_time < end:
                level = rng.choice([level] * 5 + levels)
                value = rng.choice(
                    [level] * 12 + [level + 0.5, None, math.nan, math.inf]
                )
                delay = rng.choice([1] * 12 + [800, 6000])
                samples.append(
                    (
                        ts_at(event_time),
                        series,
                        instance,
                        value,
                        ts_at(event_time + delay),
                    )
                )
                event_time += rng.choice(
                    [5] * 30 + [0, 0, 0.25, 1.5, 7, 30, 31, 60, 600, 900]
                )
    return samples + samples[:50]


EDGE_CASE_RULES = [
    make_rule_row(1, "api_up", "lt", 1.0, 30, 600, "Alerting"),
    make_rule_row(2, "memory", "gt", 80.0, 12, 60, "NoData"),
    make_rule_row(3, "memory", "gt", 90.0, 0, 3, "NoData"),
    make_rule_row(4, "memory", "lt", 90.0, 900, 31, "Alerting"),
    make_rule_row(5, "never_reported", "gt", 0.0, 45, 600, "Alerting"),
    make_rule_row(6, "api_up", "lt", 1.0, 0, 600, "NoData", paused=True),
]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list]:
    rng = random.Random(seed)
    school_tables = _generate_school_tables(rng)
    return {
        **school_tables,
        **_generate_service_tables(rng, school_tables["student_info"]),
        "metric_samples": generate_edge_case_samples(rng),
        "alert_rules": EDGE_CASE_RULES,
        **_generate_training_tables(rng),
    }
