"""Utilities for checkpoints and temporary output on shared storage that survives executor loss."""

import tempfile
import uuid
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from broadsheet.session import is_local

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may leave it unset."""
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach."
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="broadsheet-"))
    return spark.sparkContext.getCheckpointDir()


def new_workspace_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{shared_folder(spark)}/broadsheet/{prefix}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly write a DataFrame to a reliable checkpoint, to reuse it or truncate its lineage."""
    spark = frame.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_folder(spark))
    return frame.checkpoint()


def reuse_shuffle(frame: DataFrame) -> DataFrame:
    """Run a DataFrame's final shuffle once so that downstream actions reuse its output.

    Actions share shuffle files only if they share the RDD, so this wraps the internal RDD without converting its rows.
    Unlike `materialize`, it stores no second copy and preserves the lineage, which Spark uses to recompute shuffle
    files after executor loss.
    """
    spark, java_df = frame.sparkSession, frame._jdf
    # This fetches no rows, but runs the shuffle with the session's SQL settings, which `toRdd` alone wouldn't do.
    java_df.toLocalIterator()
    internal_rdd = java_df.queryExecution().toRdd()
    return DataFrame(
        spark._jsparkSession.internalCreateDataFrame(
            internal_rdd, java_df.schema(), False
        ),
        spark,
    )


def materialize_measured(
    frame: DataFrame, *measures: Column
) -> tuple[DataFrame, list[Any]]:
    """Checkpoint a DataFrame and return it with aggregate metrics observed in the same pass."""
    observation = Observation()
    aliased_measures = [
        measure.alias(str(index)) for index, measure in enumerate(measures)
    ]
    checkpointed_df = materialize(frame.observe(observation, *aliased_measures))
    metrics = observation.get
    return checkpointed_df, [metrics[str(index)] for index in range(len(measures))]


def materialize_with_count(frame: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint a DataFrame and return it with its row count."""
    checkpointed_df, (row_count,) = materialize_measured(frame, F.count("*"))
    return checkpointed_df, row_count
