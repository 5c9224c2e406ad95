"""End-to-end job that trains and publishes a model, then uses it to flag at-risk students."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cohortlens.domain import ENROLMENT_KEY
from cohortlens.functions.literals import create_literal_df
from cohortlens.model.bundle import (
    Bundle,
    resolve_bundles_path,
    load_deployed_bundle,
    read_bundles,
)
from cohortlens.model.deployment import publish_bundle
from cohortlens.model.training import Settings
from cohortlens.operators.evaluation import most_at_risk
from cohortlens.plans.evaluation import WATCHLIST_SIZE, write_predictions
from cohortlens.plans.training import DEFAULT_SETTINGS, train_classifier
from cohortlens.sources import files
from cohortlens.sources.feature_files import KEYED_TABLE, read_training_frame
from cohortlens.sources.schemas import raw_schema
from cohortlens.sources.workspace import new_scratch_path, publish


def train_and_deploy(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    bundle_location: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Train a classifier, publish it as the next version, and write predictions and a watchlist.

    ``bundle_location`` holds the previous models and is not modified; it defaults to the bundles
    table in ``data_dir``, if there is one. In addition to the training outputs, ``output_dir``
    receives ``deployed/predictions``, ``deployed/watchlist`` and the published
    ``model_bundles.parquet``, which any batch or streaming scoring job can load.

    The result joins each published score to its training-time score; the two must match.
    """
    output_dir = output_dir or new_scratch_path(spark, "deployment")
    previous_bundles = _load_previous_bundles(spark, data_dir, bundle_location)
    training_scores = train_classifier(spark, data_dir, output_dir, settings).select(
        *ENROLMENT_KEY,
        col("probability_good").alias("trained_probability"),
        (col("split") == "test").alias("is_test"),
    )
    bundles_path = f"{output_dir}/model_bundles.parquet"
    publish_bundle(
        Bundle.load(spark, f"{output_dir}/bundle"), previous_bundles, bundles_path
    )

    features_df = read_training_frame(
        spark, f"{output_dir}/feature_table/{KEYED_TABLE}"
    ).rows
    predictions = write_predictions(
        features_df, load_deployed_bundle(spark, bundles_path), f"{output_dir}/deployed"
    )
    at_risk_df = most_at_risk(predictions, WATCHLIST_SIZE)
    watchlist = publish(at_risk_df, f"{output_dir}/deployed/watchlist")
    ranks = watchlist.select(*ENROLMENT_KEY, "risk_rank")
    return predictions.join(ranks, ENROLMENT_KEY, "left").join(
        training_scores, ENROLMENT_KEY
    )


def _load_previous_bundles(
    spark: SparkSession, data_dir: str, location: str | None
) -> DataFrame:
    path = resolve_bundles_path(data_dir, location)
    if location or files.exists(spark, path):
        return read_bundles(spark, path)
    return create_literal_df(spark, [], raw_schema("model_bundles"))
