"""Shared scratch storage that all executors can access and that survives executor loss."""

import tempfile
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession

from innflow.folders import HadoopDirectory

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_setup_lock = threading.RLock()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``.

    Where nothing names one, a local session gets a temporary folder. A cluster gets an error,
    because one machine's temporary folder is invisible to the others.
    """
    sc = spark.sparkContext
    with _setup_lock:
        checkpoint_dir = (
            spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
        )
        if checkpoint_dir:
            return checkpoint_dir.rstrip("/")
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="innflow-"))
        return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory, so the result survives executor loss."""
    spark = df.sparkSession
    with _setup_lock:
        shared_uri = HadoopDirectory(spark, get_shared_folder(spark)).uri
        if not f"{spark.sparkContext.getCheckpointDir()}/".startswith(f"{shared_uri}/"):
            spark.sparkContext.setCheckpointDir(shared_uri)
    return df.checkpoint()


def materialize_as_parquet(df: DataFrame, prefix: str) -> DataFrame:
    """Like ``materialize``, but write compressed Parquet so reads benefit from column pruning."""
    path = new_scratch_path(df.sparkSession, prefix)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
