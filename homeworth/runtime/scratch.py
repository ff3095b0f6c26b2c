"""Storage of intermediate results in a shared directory, where they survive executor loss."""

import tempfile
import threading
import uuid
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from homeworth.sources.files import Location

SHARED_DIR_CONFIG_KEY = "spark.checkpoint.dir"

_folder_lock = threading.Lock()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. Only local sessions may leave it unset; they get a temporary one."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(SHARED_DIR_CONFIG_KEY, None)
    with _folder_lock:
        if sc.getCheckpointDir() is None:
            if not configured_dir and not sc.master.startswith("local"):
                raise RuntimeError(
                    f"Set {SHARED_DIR_CONFIG_KEY} to a folder that all executors share"
                )
            sc.setCheckpointDir(
                configured_dir
                or _get_application_dir(spark, f"file:{tempfile.gettempdir()}").path
            )
        return configured_dir or sc.getCheckpointDir()


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory. Data written there is kept until the application ends."""
    return (
        _get_application_dir(spark, get_shared_dir(spark))
        / f"{prefix}-{uuid.uuid4().hex[:12]}"
    ).path


def materialise(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet and read it back, so that it is computed once and its lineage is truncated."""
    spark = df.sparkSession
    path = scratch_path(spark, "step")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def checkpoint_dataframe(df: DataFrame) -> DataFrame:
    """Checkpoint a narrow result that is read in full. Faster to write than :func:`materialise`, but uncompressed."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


@cache
def _get_application_dir(spark: SparkSession, parent: str) -> Location:
    app_dir = Location(spark, parent) / f"homeworth-{uuid.uuid4().hex}"
    app_dir.create_temporary_folder()
    return app_dir
