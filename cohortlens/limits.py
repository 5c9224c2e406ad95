"""Size limits for fitted state and configuration collected to the driver.

Results are never truncated: exceeding a limit fails the job and names the Spark config to increase.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession


class CollectLimit(NamedTuple):
    """A configurable limit on the number of items collected to the driver."""

    setting: str
    default: int
    what: str

    def value(self, spark: SparkSession) -> int:
        """Return the limit configured for the session, or the default."""
        return int(spark.conf.get(self.setting, str(self.default)))

    def refusal(self, spark: SparkSession) -> str:
        """Return the error message for exceeding the limit."""
        return f"Expected at most {self.value(spark):,} {self.what}; raise {self.setting} for more"

    def collect(self, df: DataFrame) -> list[Row]:
        """Collect all rows, raising ``ValueError`` if the row count exceeds the limit."""
        max_rows = self.value(df.sparkSession)
        rows = df.limit(max_rows + 1).collect()
        if len(rows) > max_rows:
            raise ValueError(self.refusal(df.sparkSession))
        return rows


# Each level becomes a feature table column. Higher cardinality indicates free text in a category.
LEVEL_LIMIT = CollectLimit("spark.cohortlens.maxLevels", 20_000, "category levels")
# Alert rules and model parameters are shipped to every task.
RULE_LIMIT = CollectLimit("spark.cohortlens.maxRules", 10_000, "unpaused alert rules")
PARAMETER_LIMIT = CollectLimit(
    "spark.cohortlens.maxParameters", 2_000_000, "parameters in a bundle"
)
CLASS_LIMIT = CollectLimit("spark.cohortlens.maxClasses", 100, "classes")
BATCH_LIMIT = CollectLimit("spark.cohortlens.maxDeliveries", 1_000_000, "deliveries")
PARTITION_LIMIT = CollectLimit(
    "spark.cohortlens.maxParts", 100_000, "courses or days in a delivery"
)
