import json
import math
from dataclasses import replace

import numpy as np
import pytest
from cohortlens.functions.vectors import feature_names
from cohortlens.model.network import Network, compute_metric_sums


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = Network((4, 5, 3, 1), rng.normal(size=47))
    inputs = rng.normal(size=(9, 4))
    targets = rng.integers(0, 2, 9)
    dropout_mask = (rng.random((9, 5)) > 0.3) / 0.7

    def compute_loss(params):
        return compute_metric_sums(
            Network(network.widths, params).gradient(inputs, targets, dropout_mask)[1],
            targets,
        )[1]

    perturbations = np.eye(47) * 1e-6
    numeric_grad = [
        (compute_loss(network.values + d) - compute_loss(network.values - d)) / 2e-6
        for d in perturbations
    ]
    assert network.gradient(inputs, targets, dropout_mask)[0] == pytest.approx(
        numeric_grad, abs=1e-6
    )


def test_loss_stays_finite_for_extreme_logits():
    assert compute_metric_sums(np.array([1e5, -1e5]), np.array([0, 0])).tolist() == [
        2,
        1e5,
        1,
        1,
    ]


def make_noisy_xor_rows(count: int) -> list[tuple]:
    """Generate (features, target) rows with a noisy XOR target that no linear model can learn."""
    rng = np.random.default_rng(3)
    points = rng.normal(size=(count, 2))
    targets = (points[:, 0] * points[:, 1] > 0) ^ (rng.random(count) < 0.05)
    return [(point.tolist(), int(target)) for point, target in zip(points, targets)]


@pytest.fixture
def keyless_csv(tmp_path):
    path = tmp_path / "table.csv"
    path.write_text(
        "a,b,target\n"
        + "".join(f"{a},{b},{t}\n" for (a, b), t in make_noisy_xor_rows(203))
    )
    return str(path)


def load_fitted_state(output_dir) -> list:
    """Load the saved vocabulary and the rounded medians, scaler means and network parameters."""
    components = {
        path.stem: json.loads(path.read_text())
        for path in output_dir.glob("bundle/*.json")
    }
    fitted_params = [
        *components["medians"]["fill_values"].values(),
        *components["scaler"]["scaler"]["mean"],
        *Network.from_layers(components["layers"]["layers"]).values,
    ]
    return [components["vocabulary"], np.round(fitted_params, 8).tolist()]


def perturb_student(student: tuple) -> tuple:
    return *student[:4], "Elsewhere", *student[5:9], "9999", *student[10:]
