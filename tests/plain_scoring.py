"""Pure-Python reference implementation of per-request scoring, used to verify the Spark jobs."""

import json
import math


def parse_strict_json(text):
    def reject_constant(name):
        raise ValueError(name)

    return json.loads(text, parse_constant=reject_constant)


def parse_request_features(body) -> dict[str, float] | None:
    """Return the numeric features in a request body, or None if the body is invalid."""
    try:
        raw_features = parse_strict_json(body)["features"]
        features = {
            name: (
                parse_strict_json(value)
                if isinstance(value, str) and value == value.strip()
                else value
            )
            for name, value in raw_features.items()
        }
    except (ValueError, TypeError, KeyError, AttributeError):
        return None
    if all(isinstance(value, int | float) for value in features.values()):
        return {name: float(value) for name, value in features.items()}
    return None


def build_model_inputs(features: dict | None, bundle: dict) -> list[float] | None:
    if features is None:
        return None
    values = [features.get(name, 0.0) for name in bundle["feature_columns"]]
    return values if all(map(math.isfinite, values)) else None


def scaled(values: list[float], bundle: dict) -> list[float]:
    scaler = bundle["scaler"]
    return [
        (x - mean) / scale
        for x, mean, scale in zip(values, scaler["mean"], scaler["scale"])
    ]


def predict_probability(features: dict | None, bundle: dict) -> float | None:
    values = build_model_inputs(features, bundle)
    if values is None:
        return None
    values = scaled(values, bundle)
    for layer in bundle["layers"]:
        pre_activations = [
            math.sumprod(values, w) + b
            for w, b in zip(zip(*layer["weights"]), layer["bias"])
        ]
        values = [max(z, 0.0) for z in pre_activations]
    return 1 / (1 + math.exp(min(-pre_activations[0], 700)))


def probability_to_label(prob_good: float | None) -> str | None:
    return None if prob_good is None else "Good" if prob_good >= 0.5 else "At_Risk"


def build_response(body, bundle: dict) -> dict:
    features = parse_request_features(body)
    prob_good = predict_probability(features, bundle)
    status = (
        "rejected" if features is None else "error" if prob_good is None else "success"
    )
    return {
        "status": status,
        "prediction": probability_to_label(prob_good),
        "probability_good": prob_good,
    }


def compute_risk_scores(enrolments: list[dict], bundle: dict) -> list[dict]:
    """Score the enrolments that have any activity, omitting null features from each request."""
    scores = []
    for row in enrolments:
        counts = {
            n: row[n] or 0
            for n in ("assessment_submitted_count", "vle_interaction_count")
        }
        features = {
            name: value for name, value in row.items() if isinstance(value, int | float)
        }
        features |= {
            f"{name}_{value}": 1.0
            for name, value in row.items()
            if isinstance(value, str)
        }
        prob_good = predict_probability(features, bundle)
        if any(counts.values()):
            scores.append(
                {
                    **dict(list(row.items())[:3]),
                    "model_version": bundle["model_version"],
                    "probability_good": prob_good,
                    "prediction": probability_to_label(prob_good),
                    **counts,
                }
            )
    return scores
