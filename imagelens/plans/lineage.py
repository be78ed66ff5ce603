"""Reliable checkpointing, so intermediate results survive executor loss."""

import atexit
import shutil
import tempfile
import threading
import uuid
import weakref

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_SETTING = "spark.checkpoint.dir"
_folder_lock = threading.Lock()
_materialized: weakref.WeakSet[DataFrame] = weakref.WeakSet()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return this application's directory under `spark.checkpoint.dir`, which is shared by all executors.

    The setting is optional only in local mode, where it defaults to a temporary directory removed on exit.
    """
    sc = spark.sparkContext
    with _folder_lock:
        if sc.getCheckpointDir() is None:
            checkpoint_dir = spark.conf.get(_CHECKPOINT_SETTING, None)
            if not checkpoint_dir:
                if not sc.master.startswith("local"):
                    raise RuntimeError(
                        f"Set {_CHECKPOINT_SETTING} to a folder that all executors share"
                    )
                checkpoint_dir = tempfile.mkdtemp(prefix="imagelens-")
                atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
            sc.setCheckpointDir(checkpoint_dir)
        return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame. A DataFrame produced by this function is returned unchanged.

    Operators call this on narrow DataFrames that they reuse, so pixel data is scanned only once.
    """
    if df in _materialized:
        return df
    get_checkpoint_dir(df.sparkSession)
    checkpointed = df.checkpoint()
    _materialized.add(checkpointed)
    return checkpointed


def materialize_parquet(df: DataFrame) -> DataFrame:
    """Like `materialize`, but writes to Parquet and reads it back. Intended for state in iterative algorithms.

    A checkpoint inherits the optimizer's size estimate. Each self-join squares that estimate, so after about
    twenty self-joins planning takes longer than execution. Reading from Parquet resets it to the actual size.
    """
    path = new_scratch_path(df.sparkSession, "table")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
