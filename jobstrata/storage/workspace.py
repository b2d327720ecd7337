"""Scratch space in the folder that all executors share, named by ``spark.checkpoint.dir``."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from jobstrata.storage import files


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the application's checkpoint directory. Configuring one is optional only in local mode."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    current_dir = sc.getCheckpointDir() or ""
    if configured_dir and not current_dir.startswith(
        files.make_folder(spark, configured_dir)
    ):
        sc.setCheckpointDir(configured_dir)
    elif not current_dir:
        if not sc.master.startswith("local"):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="jobstrata-"))
    return sc.getCheckpointDir()


def job_folder(spark: SparkSession, output_dir: str | None = None) -> str:
    """Return a job's output directory: ``output_dir``, or a temporary one deleted when the application exits."""
    if output_dir is not None:
        return files.make_folder(spark, output_dir)
    temp_dir = files.OwnFolder(
        spark, f"{get_checkpoint_folder(spark)}/job-{uuid.uuid4().hex}"
    )
    temp_dir.remove_at_exit()
    return temp_dir.path


def materialise(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage so that it survives executor loss."""
    get_checkpoint_folder(df.sparkSession)
    return df.checkpoint()


def materialise_as_parquet(df: DataFrame) -> DataFrame:
    """Like :func:`materialise`, but write Parquet so that Spark gets size statistics from the files.

    A checkpoint inherits its plan's size estimate, which iterative self-joins raise to a power on every iteration.
    """
    temp_dir = job_folder(df.sparkSession)
    df.write.mode("append").parquet(temp_dir)
    return df.sparkSession.read.schema(df.schema).parquet(temp_dir)
