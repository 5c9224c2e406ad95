"""Shared scratch directory for checkpoints that truncate lineage and for default job output."""

import atexit
import shutil
import tempfile
import uuid
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def get_scratch_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a local session may leave the setting out. It gets a temporary folder that lasts as
    long as the process.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_CONF, None)
    current_dir = sc.getCheckpointDir()
    expected_parent = urlsplit(configured_dir or "").path.rstrip("/")
    if current_dir is None or f"{expected_parent}/" not in current_dir:
        sc.setCheckpointDir(configured_dir or _get_local_scratch_dir(sc.master))
    return sc.getCheckpointDir()


def _get_local_scratch_dir(master: str) -> str:
    if master.partition("[")[0] != "local":
        raise ValueError(
            f"Set {CHECKPOINT_DIR_CONF} to a folder that all executors can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="cohortlens-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return f"file:{temp_dir}"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the scratch directory, for jobs run without an output directory."""
    return f"{get_scratch_dir(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the scratch directory so it survives executor loss."""
    get_scratch_dir(rows.sparkSession)
    return rows.checkpoint()


def publish(rows: DataFrame, path: str) -> DataFrame:
    """Write a job's result as Parquet, overwriting any previous output, and read it back."""
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
