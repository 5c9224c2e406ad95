import numpy as np
import pytest
from cohortlens.functions.vectors import feature_names
from cohortlens.model import bundle as bundles
from cohortlens.model.bundle import Bundle
from cohortlens.model.scoring import score
from tests import plain_scoring as plain
from tests.awkward_data import generate_edge_case_tables
from tests.support import read_table_rows, write_tables

# Synthetic malformed and edge-case request bodies, each mapped to its expected
# (validation status, feature count, invalid feature names).
EXPECTED_VALIDATION_RESULTS = {
    None: ("not_an_object", None, None),
    "": ("not_an_object", None, None),
    "7": ("not_an_object", None, None),
    '{"features": {}}{}': ("not_an_object", None, None),
    '{"features": {"a": 1,}}': ("not_an_object", None, None),
    '{"features": {"a": 01}}': ("not_an_object", None, None),
    '{"features": {"a": -Infinity}}': ("not_an_object", None, None),
    '{"features": {"a\n": 1}}': ("not_an_object", None, None),
    "[" * 200_000: ("not_an_object", None, None),
    '{"features": {"a": 1}, "x": '
    + '[{"]\\"":' * 9000
    + "0"
    + "}]" * 9000
    + "}": ("valid", 1, []),
    '{"features": {"a": ' + "[" * 12_000 + "]" * 12_000 + "}}": ("bad_value", 1, ["a"]),
    '{"features": {}, "x": '
    + "[" * 12_000
    + "1,"
    + "]" * 12_000
    + "}": ("not_an_object", None, None),
    '{"x": {"features": {}}}': ("no_features", None, None),
    '{"features": "{}"}': ("no_features", None, None),
    '{"features": {}, "features": 1}': ("no_features", None, None),
    '{"features": {"a": 1, "a": null}}': ("bad_value", 1, ["a"]),
    '{"features": {"b": " 1", "a": "+1", "B": "True", "c": {}, "d": "1\\n", "e": "１"}}': (
        "bad_value",
        6,
        ["B", "a", "b", "c", "d", "e"],
    ),
    '{"features": {"\\ud800": "NaN"}}': ("bad_value", 1, ["\\ud800"]),
    ' {"features": 1, "features": {}}\n': ("valid", 0, []),
    '{"features": {"a": null, "\\u0061": "false", "A": "-1.5E+3", "": 1e999}}': (
        "valid",
        3,
        [],
    ),
    '{"features": {"a": ' + "9" * 5000 + "}}": ("valid", 1, []),
}


@pytest.fixture(scope="module")
def requests(awkward_dir):
    rows_by_id = {
        row["request_id"]: row
        for row in read_table_rows(awkward_dir, "prediction_requests")
    }
    return [
        {**row, "sent": plain.parse_request_features(row["body"])}
        for row in rows_by_id.values()
    ]


@pytest.fixture(scope="module")
def stored(awkward_dir):
    return {
        row["model_version"]: row
        for row in read_table_rows(awkward_dir, "model_bundles")
    }


@pytest.fixture(scope="module")
def undeployed_dir(tmp_path_factory):
    tables = {**generate_edge_case_tables(), "model_bundles": [{"model_version": 1}]}
    return write_tables(tmp_path_factory.mktemp("undeployed"), **tables)


def test_load_rejects_components_from_different_bundles(spark, stored, tmp_path):
    (tmp_path / "mixed").mkdir()
    for version, components in {
        1: bundles.BUNDLE_COMPONENTS[:1],
        2: bundles.BUNDLE_COMPONENTS[1:],
    }.items():
        Bundle.from_pieces(stored[version]).save(spark, str(tmp_path / "saved"))
        for component in components:
            text = (tmp_path / f"saved/{component}.json").read_text()
            (tmp_path / f"mixed/{component}.json").write_text(text)
    with pytest.raises(ValueError, match="different bundles"):
        Bundle.load(spark, str(tmp_path / "mixed"))
