"""Publish trained bundles as new versions and hot-reload them in running jobs."""

import uuid
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions.literals import create_literal_df
from cohortlens.model.bundle import (
    Bundle,
    UnusableBundleError,
    load_deployed_bundle,
    read_bundles,
)
from cohortlens.sources import files
from cohortlens.sources.schemas import raw_schema


def publish_bundle(bundle: Bundle, previous_bundles: DataFrame, path: str) -> int:
    """Merge ``previous_bundles`` and a new bundle into the table at ``path``; return its version.

    The version is the current maximum plus one, counting incomplete bundles. A network already in
    the table keeps its version and is not added again. New rows are committed with a single rename,
    so readers see either the old table or the new one.
    """
    spark = previous_bundles.sparkSession
    schema = raw_schema("model_bundles")
    is_new_table = not files.exists(spark, path)
    published = previous_bundles.limit(0) if is_new_table else read_bundles(spark, path)
    known_bundles = published.union(previous_bundles).distinct()
    if known_bundles.groupBy("model_version").count().filter("count > 1").count():
        raise ValueError(f"{path} uses a version of the given table for another bundle")

    new_rows = previous_bundles.join(published, "model_version", "left_anti")
    bundle_df = create_literal_df(spark, [bundle.to_pieces()], schema)
    version = _get_latest_version(
        known_bundles.join(bundle_df, ["feature_columns", "layers"], "left_semi")
    )
    if version is None:
        version = (_get_latest_version(known_bundles) or 0) + 1
        versioned_bundle = replace(bundle, version=version)
        new_rows = new_rows.union(
            create_literal_df(spark, [versioned_bundle.to_pieces()], schema)
        )
    elif new_rows.isEmpty():
        return version

    staging_path = f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
    new_rows.repartition(1).write.parquet(staging_path)
    if is_new_table:
        files.rename(spark, staging_path, path)
    else:
        (part_file,) = files.glob(spark, f"{staging_path}/part-*")
        files.rename(spark, part_file, f"{path}/{part_file.rpartition('/')[2]}")
    return version


def _get_latest_version(bundles: DataFrame) -> int | None:
    return bundles.agg(F.max("model_version")).first()[0]


class DeployedBundleCache:
    """Callable that returns the bundle deployed at a location, or None if none is complete.

    The bundle is reloaded only when the files at the location change. While a saved folder is
    only partially overwritten, the previously cached bundle is returned.
    """

    def __init__(self, spark: SparkSession, location: str):
        self._spark, self._location = spark, location
        self._signature, self._bundle = None, None

    def __call__(self) -> Bundle | None:
        if not files.exists(self._spark, self._location):
            return None
        signature = files.compute_fingerprint(self._spark, self._location)
        if signature != self._signature:
            try:
                self._bundle = load_deployed_bundle(self._spark, self._location)
            except UnusableBundleError:
                return self._bundle
            self._signature = signature
        return self._bundle
