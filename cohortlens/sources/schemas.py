"""Schemas for the seven course exports and for the training and serving tables."""

from enum import Enum, auto


class ColumnKind(Enum):
    """Logical type of an export column, which determines how it is parsed."""

    CODE = auto()
    TEXT = auto()
    NUMBER = auto()
    ID = auto()
    DELIVERY = auto()


# Numeric columns arrive as strings and may contain missing-value markers or free text.
RAW_TYPES = {
    ColumnKind.CODE: "string",
    ColumnKind.TEXT: "string",
    ColumnKind.NUMBER: "string",
    ColumnKind.ID: "bigint",
    ColumnKind.DELIVERY: "int",
}
CLEAN_TYPES = {**RAW_TYPES, ColumnKind.NUMBER: "double"}

_COURSE_COLUMNS = {"code_module": ColumnKind.CODE, "code_presentation": ColumnKind.CODE}
_ENROLMENT_COLUMNS = {**_COURSE_COLUMNS, "id_student": ColumnKind.ID}

EXPORT_TABLES = {
    "student_info": {
        **_ENROLMENT_COLUMNS,
        "gender": ColumnKind.TEXT,
        "region": ColumnKind.TEXT,
        "highest_education": ColumnKind.TEXT,
        "imd_band": ColumnKind.TEXT,
        "age_band": ColumnKind.TEXT,
        "num_of_prev_attempts": ColumnKind.NUMBER,
        "studied_credits": ColumnKind.NUMBER,
        "disability": ColumnKind.TEXT,
        "final_result": ColumnKind.TEXT,
    },
    "courses": {**_COURSE_COLUMNS, "module_presentation_length": ColumnKind.NUMBER},
    "student_registration": {
        **_ENROLMENT_COLUMNS,
        "date_registration": ColumnKind.NUMBER,
        "date_unregistration": ColumnKind.NUMBER,
    },
    "assessments": {
        "id_assessment": ColumnKind.ID,
        **_COURSE_COLUMNS,
        "assessment_type": ColumnKind.TEXT,
        "date": ColumnKind.NUMBER,
        "weight": ColumnKind.NUMBER,
    },
    "student_assessment": {
        "id_assessment": ColumnKind.ID,
        "id_student": ColumnKind.ID,
        "date_submitted": ColumnKind.NUMBER,
        "is_banked": ColumnKind.NUMBER,
        "score": ColumnKind.NUMBER,
        "batch_no": ColumnKind.DELIVERY,
    },
    "student_vle": {
        **_ENROLMENT_COLUMNS,
        "id_site": ColumnKind.ID,
        "date": ColumnKind.NUMBER,
        "sum_click": ColumnKind.NUMBER,
        "batch_no": ColumnKind.DELIVERY,
    },
    "vle": {
        "id_site": ColumnKind.ID,
        **_COURSE_COLUMNS,
        "activity_type": ColumnKind.TEXT,
        "week_from": ColumnKind.NUMBER,
        "week_to": ColumnKind.NUMBER,
    },
}

_BUNDLE_SCHEMA = (
    "feature_columns array<string>, scaler struct<mean: array<double>, scale: array<double>>,"
    " layers array<struct<weights: array<array<double>>, bias: array<double>>>,"
    " class_labels array<string>"
)

SERVICE_TABLE_SCHEMAS = {
    "model_bundles": f"model_version bigint, {_BUNDLE_SCHEMA}",
    "early_warning_bundles": (
        f"model_version bigint, {_BUNDLE_SCHEMA}, cutoff_day int,"
        " medians array<struct<measure: string, fill_value: double>>,"
        " levels array<struct<category: string, level: string>>"
    ),
    "training_runs": (
        "run_id bigint, experiment string, run_name string, trial int, started_at timestamp,"
        " params struct<data_path: string, epochs: int, batch_size: int, learning_rate: double,"
        " hidden_units: int, dropout: double, test_size: double, seed: bigint>,"
        " metrics struct<accuracy: double, precision: double, recall: double, f1_score: double>,"
        " history array<struct<epoch: int, loss: double, accuracy: double, val_loss: double,"
        " val_accuracy: double>>"
    ),
    "prediction_requests": "request_id bigint, ts timestamp, body string",
    "request_log": (
        "request_id bigint, ts timestamp, received_at timestamp, instance string, status string,"
        " prediction string, probability_good double, latency_seconds double,"
        " code_module string, code_presentation string, id_student bigint"
    ),
    "metric_samples": (
        "ts timestamp, series string, instance string, value double, received_at timestamp"
    ),
    "alert_rules": (
        "rule_id bigint, title string, series string, comparator string, threshold double,"
        " hold_seconds int, lookback_seconds int, no_data_state string, severity string,"
        " is_paused boolean"
    ),
}


def get_columns_by_kind(table: str, *kinds: ColumnKind) -> list[str]:
    """Return the names of an export table's columns that match any of the given kinds."""
    return [name for name, kind in EXPORT_TABLES[table].items() if kind in kinds]


def raw_schema(table: str) -> str:
    """Return the DDL schema of a table before cleaning."""
    return SERVICE_TABLE_SCHEMAS.get(table) or _build_export_schema(table, RAW_TYPES)


def clean_schema(table: str) -> str:
    """Return the DDL schema of a table after its numeric strings have been parsed."""
    return SERVICE_TABLE_SCHEMAS.get(table) or _build_export_schema(table, CLEAN_TYPES)


def _build_export_schema(table: str, types_by_kind: dict[ColumnKind, str]) -> str:
    return ", ".join(
        f"{name} {types_by_kind[kind]}" for name, kind in EXPORT_TABLES[table].items()
    )
