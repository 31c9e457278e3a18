"""Staging and checkpointing on shared storage, so intermediate results survive executor loss."""

import logging
import re
import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession

from reviewprep.session import session_settings
from reviewprep.storage import Storage, escape_glob_path

_log = logging.getLogger(__name__)

CHECKPOINT_SETTING = "spark.checkpoint.dir"
WORK_FOLDER_SETTING = "spark.reviewprep.workFolder"

# Delete shuffle files as soon as a table is written instead of waiting for garbage collection.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def shared_folder(spark: SparkSession) -> str:
    """Return this application's directory under ``spark.checkpoint.dir``.

    If it is unset, a local session uses a temporary directory that is deleted on application exit.
    The setting is required on a cluster because local disks are not shared between nodes.
    """
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(
            spark.conf.get(CHECKPOINT_SETTING, None) or _local_folder(spark)
        )
    return context.getCheckpointDir()


def _local_folder(spark: SparkSession) -> str:
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="reviewprep-")
    Storage(spark, temp_dir).remove_on_exit(temp_dir)
    return temp_dir


def new_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared directory, without registering it for cleanup."""
    return f"{shared_folder(spark)}/{label}-{uuid.uuid4().hex}"


def result_path(spark: SparkSession, label: str) -> str:
    """Return the output path for a query's table, model or stream.

    If ``spark.reviewprep.workFolder`` is set, the path is under that directory and stable across
    runs, so streams and refreshes can resume. Otherwise, each call returns a new path.
    """
    work_dir = spark.conf.get(WORK_FOLDER_SETTING, None)
    path = f"{work_dir}/{label}" if work_dir else new_path(spark, label)
    _log.info("Keeping %s in %s", label, path)
    return path


def temporary_folder(spark: SparkSession, label: str) -> str:
    """Create a subdirectory of the shared directory that is deleted on application exit."""
    temp_dir = new_path(spark, label)
    Storage(spark, temp_dir).create_temporary(temp_dir)
    return temp_dir


def stage(df: DataFrame, label: str) -> DataFrame:
    """Materialise ``df`` as a temporary Parquet table.

    Use for large results whose later reads benefit from column pruning.
    """
    return _stage_to_parquet(temporary_folder(df.sparkSession, label), df)


def with_deterministic_order(df: DataFrame, label: str) -> DataFrame:
    """Stage ``df`` if its plan contains a shuffle, so row order is stable across task retries."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return stage(df, label) if re.search(r"\bExchange\b", plan) else df


class IterationStager:
    """Stages the result of each loop iteration, keeping only the latest on disk."""

    def __init__(self, label: str):
        self._label = label
        self._folder: str | None = None

    def stage(self, df: DataFrame) -> DataFrame:
        """Stage ``df`` and delete the previous call's table, which can no longer be read."""
        previous_dir, self._folder = self._folder, temporary_folder(
            df.sparkSession, self._label
        )
        staged = _stage_to_parquet(self._folder, df)
        if previous_dir is not None:
            Storage(df.sparkSession, previous_dir).remove_early(previous_dir)
        return staged


def _stage_to_parquet(staging_dir: str, df: DataFrame) -> DataFrame:
    spark = df.sparkSession
    path = f"{staging_dir}/table"
    _log.info("Staging %s", path)
    with session_settings(spark, _SHUFFLE_CLEANUP_SETTINGS):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(escape_glob_path(path))


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` and truncate its lineage. Use for aggregates that are reread in full.

    The checkpoint files are deleted on application exit, unless Spark cleans them up first.
    """
    spark = df.sparkSession
    storage = Storage(spark, shared_folder(spark))
    checkpointed = df.checkpoint()
    storage.remove_on_exit(
        checkpointed._jdf.queryExecution().logical().rdd().getCheckpointFile().get()
    )
    return checkpointed


def checkpoint_with_aggregate(
    df: DataFrame, aggregate: Column
) -> tuple[DataFrame, int]:
    """Checkpoint ``df`` and evaluate an integer aggregate over it in the same pass."""
    # In Spark 4.1, an ``Observation`` object makes the session unserialisable, along with every
    # MLlib model fitted afterwards. A named observation avoids this.
    observed = df.observe("total", aggregate.cast("long"))
    checkpointed = checkpoint(observed)
    metrics = observed._jdf.queryExecution().observedMetrics()
    return checkpointed, metrics.apply("total").get(0) or 0
