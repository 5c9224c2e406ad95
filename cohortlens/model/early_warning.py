"""Early-warning models: a bundle with its fitted feature encoder and cutoff day."""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession

from cohortlens.domain import CATEGORICAL_COLUMNS
from cohortlens.model.bundle import Bundle, iter_complete_rows, get_latest_complete_row
from cohortlens.operators.encoding import FeatureEncoder, MedianImputer, Vocabulary
from cohortlens.sources import files
from cohortlens.sources.tables import read_raw

_CUTOFF_FILE = "cutoff.json"
_COMPLETE_STATE_FILTER = (
    "cutoff_day IS NOT NULL"
    " AND forall(medians, m -> m.measure IS NOT NULL AND m.fill_value IS NOT NULL)"
    " AND forall(levels, l -> l.category IS NOT NULL AND l.level IS NOT NULL)"
)


@dataclass(frozen=True)
class EarlyWarningModel:
    """The artifacts required to score enrolments as of ``cutoff_day``."""

    bundle: Bundle
    encoder: FeatureEncoder
    cutoff_day: int

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the bundle, encoder and cutoff day to one folder."""
        self.bundle.save(spark, folder)
        self.encoder.save(spark, folder)
        files.write_json(
            spark, f"{folder}/{_CUTOFF_FILE}", {"cutoff_day": self.cutoff_day}
        )

    @classmethod
    def find(cls, spark: SparkSession, location: str) -> Self | None:
        """Load the model in a folder, or the latest complete one in a table (``*.parquet``)."""
        if location.endswith(".parquet"):
            row = get_latest_complete_row(
                _read_bundles_with_complete_state(spark, location)
            )
            return cls._from_row(row) if row else None
        bundle = Bundle.load(spark, location)
        encoder = FeatureEncoder.load(spark, location)
        return cls(
            bundle, encoder, **files.read_json(spark, f"{location}/{_CUTOFF_FILE}")
        )

    @classmethod
    def find_all(cls, spark: SparkSession, location: str) -> Iterator[Self]:
        """Yield the model in a folder, or every complete one in a table, ordered by cutoff day."""
        if location.endswith(".parquet"):
            models = _read_bundles_with_complete_state(spark, location).orderBy(
                "cutoff_day"
            )
            yield from map(cls._from_row, iter_complete_rows(models))
        else:
            yield cls.find(spark, location)

    @classmethod
    def _from_row(cls, row: Mapping[str, Any]) -> Self:
        medians = {entry["measure"]: entry["fill_value"] for entry in row["medians"]}
        levels = {
            category: [
                entry["level"]
                for entry in row["levels"]
                if entry["category"] == category
            ]
            for category in CATEGORICAL_COLUMNS
        }
        encoder = FeatureEncoder(MedianImputer(medians), Vocabulary(levels))
        return cls(Bundle.from_pieces(row), encoder, row["cutoff_day"])


def _read_bundles_with_complete_state(
    spark: SparkSession, table_path: str
) -> DataFrame:
    files.require_exists(spark, table_path, "table of early-warning models")
    return read_raw(spark, table_path, "early_warning_bundles").filter(
        _COMPLETE_STATE_FILTER
    )
