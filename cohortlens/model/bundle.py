"""Model bundles: a network packaged with its scaler, feature order and class labels.

A bundle is stored as a row in a bundles table, or as a folder with one JSON file per component.
"""

import hashlib
import json
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import batched
from typing import Any, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    col,
    desc,
    expr,
    forall,
    isnotnull,
    lit,
    raise_error,
    size,
    when,
)

from cohortlens import limits
from cohortlens.domain import CLASS_LABELS
from cohortlens.functions.literals import create_literal_df
from cohortlens.model.network import Network
from cohortlens.operators.encoding import Scaler
from cohortlens.sources import files
from cohortlens.sources.schemas import raw_schema
from cohortlens.sources.tables import read_raw

BUNDLE_COMPONENTS = ["layers", "scaler", "feature_columns", "class_labels"]

# Each network is serialized to every task, so limit how many are sent at once.
BUNDLES_PER_PASS = 8


class UnusableBundleError(ValueError):
    """Raised when the saved components do not form a valid bundle."""


class IncompleteBundleError(UnusableBundleError):
    """Raised when a bundle is missing required components."""

    def __init__(self, source: str, missing: list[str]):
        super().__init__(f"The bundle {source} lacks {', '.join(missing)}")
        self.missing = missing


@dataclass(frozen=True)
class Bundle:
    """The versioned model artifacts required for scoring."""

    network: Network
    scaler: Scaler
    version: int = 1

    @property
    def feature_columns(self) -> list[str]:
        """The input feature names, in order."""
        return self.scaler.feature_columns

    @classmethod
    def from_pieces(cls, components: Mapping[str, Any], source: str = "given") -> Self:
        """Build a bundle from a bundles table row.

        Raises ``IncompleteBundleError`` listing every component that is null or contains a null.
        """
        missing = [
            name for name in BUNDLE_COMPONENTS if _contains_null(components.get(name))
        ]
        if missing:
            raise IncompleteBundleError(source, missing)
        if components["class_labels"] != CLASS_LABELS:
            raise ValueError(
                f"The bundle {source} has the labels {components['class_labels']}"
            )
        scaler = Scaler(components["feature_columns"], **components["scaler"])
        return cls(
            Network.from_layers(components["layers"]),
            scaler,
            components["model_version"],
        )

    def to_pieces(self) -> dict[str, Any]:
        """Serialize the bundle to a bundles table row."""
        return {
            "model_version": self.version,
            "feature_columns": self.feature_columns,
            "scaler": {"mean": self.scaler.mean, "scale": self.scaler.scale},
            "layers": self.network.to_layers(),
            "class_labels": CLASS_LABELS,
        }

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the components to a folder, overwriting any existing bundle."""
        components = self.to_pieces()
        digest = hashlib.sha256(
            json.dumps(components, sort_keys=True).encode()
        ).hexdigest()
        for name in BUNDLE_COMPONENTS:
            document = {
                "model_version": self.version,
                "digest": digest,
                name: components[name],
            }
            files.write_json(spark, f"{folder}/{name}.json", document, indent=None)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load a saved or exported bundle. Raises if components are missing or digests differ."""
        exported_paths = files.glob(spark, f"{folder}/part-*.json")
        paths = exported_paths or [
            f"{folder}/{name}.json" for name in BUNDLE_COMPONENTS
        ]
        documents = [
            files.read_json(spark, path) for path in paths if files.exists(spark, path)
        ]
        if len({document.get("digest") for document in documents}) > 1:
            raise UnusableBundleError(
                f"The pieces at {folder} belong to different bundles"
            )
        components = {
            name: value for document in documents for name, value in document.items()
        }
        return cls.from_pieces(components, f"at {folder}")


def _contains_null(value: Any) -> bool:
    if isinstance(value, Mapping):
        value = list(value.values())
    return any(map(_contains_null, value)) if isinstance(value, list) else value is None


def _is_complete_array(array: Column | str, element_is_whole=isnotnull) -> Column:
    return coalesce(
        forall(array, lambda element: element_is_whole(element)), lit(False)
    )


def _is_complete_layer(layer: Column) -> Column:
    return _is_complete_array(
        layer["weights"], _is_complete_array
    ) & _is_complete_array(layer["bias"])


def _build_completeness_checks() -> dict[str, Column]:
    return {
        "layers": _is_complete_array("layers", _is_complete_layer),
        "scaler": _is_complete_array("scaler.mean")
        & _is_complete_array("scaler.scale"),
        "feature_columns": _is_complete_array("feature_columns"),
        "class_labels": _is_complete_array("class_labels"),
    }


def inspect_bundles(bundles: DataFrame) -> DataFrame:
    """Add ``missing_pieces``, ``is_ready`` and ``parameter_count`` columns.

    ``feature_columns`` is set to null if it contains a null.
    """
    is_complete = _build_completeness_checks()
    missing = array_compact(
        F.array(*(when(~is_complete[name], name) for name in BUNDLE_COMPONENTS))
    )
    parameter_count = expr(
        "aggregate(layers, 0L, (n, layer) -> n + size(flatten(layer.weights)) + size(layer.bias))"
    )
    return bundles.withColumns(
        {
            "missing_pieces": missing,
            "is_ready": size(missing) == 0,
            "feature_columns": when(
                is_complete["feature_columns"], col("feature_columns")
            ),
            "parameter_count": when(is_complete["layers"], parameter_count),
        }
    )


def _enforce_parameter_limit(inspected: DataFrame) -> DataFrame:
    """Fail the query before collecting a bundle that is too large to send to tasks."""
    spark = inspected.sparkSession
    too_large = col("parameter_count") > limits.PARAMETER_LIMIT.value(spark)
    limit_error = raise_error(limits.PARAMETER_LIMIT.refusal(spark))
    return inspected.withColumn(
        "layers", when(too_large, limit_error).otherwise(col("layers"))
    )


def export_bundles(bundles: DataFrame, folder: str) -> DataFrame:
    """Write each bundle to ``folder/version=N`` on the executors, then read the table back."""
    writer = bundles.withColumn("version", col("model_version")).write.partitionBy(
        "version"
    )
    writer.json(folder, mode="overwrite", ignoreNullFields=False)
    reader = bundles.sparkSession.read.schema(bundles.schema)
    return reader.json(folder, mode="FAILFAST").select(*bundles.columns)


def get_latest_complete_row(bundles: DataFrame) -> dict[str, Any] | None:
    """Return the row of the complete bundle with the highest version, or None."""
    complete = inspect_bundles(bundles).filter("is_ready")
    latest_row = _enforce_parameter_limit(
        complete.orderBy(desc("model_version")).limit(1)
    ).first()
    return latest_row.asDict(recursive=True) if latest_row else None


def get_deployed_bundle(bundles: DataFrame) -> Bundle | None:
    """Return the complete bundle with the highest version, or None."""
    components = get_latest_complete_row(bundles)
    return Bundle.from_pieces(components) if components else None


def iter_complete_rows(bundles: DataFrame) -> Iterator[dict[str, Any]]:
    """Iterate over the rows of complete bundles, fetching them to the driver lazily."""
    complete = inspect_bundles(bundles).filter("is_ready")
    return (
        row.asDict(recursive=True)
        for row in _enforce_parameter_limit(complete).toLocalIterator()
    )


def iter_bundle_batches(bundles: DataFrame) -> Iterator[list[Bundle]]:
    """Yield all complete bundles in batches small enough to apply in one pass over a table."""
    for rows in batched(iter_complete_rows(bundles), BUNDLES_PER_PASS):
        yield [Bundle.from_pieces(row) for row in rows]


def read_bundles(spark: SparkSession, location: str) -> DataFrame:
    """Read a bundles table (``*.parquet``), or a saved bundle folder as a single-row table."""
    if location.endswith(".parquet"):
        files.require_exists(spark, location, "bundles table")
        return read_raw(spark, location, "model_bundles")
    components = Bundle.load(spark, location).to_pieces()
    return create_literal_df(spark, [components], raw_schema("model_bundles"))


def load_deployed_bundle(spark: SparkSession, location: str) -> Bundle | None:
    """Load the bundle to serve from a bundles table or a saved bundle folder."""
    if location.endswith(".parquet"):
        return get_deployed_bundle(read_bundles(spark, location))
    return Bundle.load(spark, location)


def resolve_bundles_path(data_dir: str, location: str | None) -> str:
    """Return ``location`` if set, otherwise the path of the bundles table in ``data_dir``."""
    return location or f"{data_dir}/model_bundles.parquet"
