"""Intermediate results, persisted to shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from spokehouse.storage.files import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Writer options that produce smaller Parquet files than the defaults at about the same speed.
COMPACT_PARQUET = {"compression": "zstd", "parquet.compression.codec.zstd.level": "1"}


def get_scratch_root(spark: SparkSession) -> str:
    """Return this application's scratch directory under ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
        is_local = sc.master == "local" or sc.master.startswith("local[")
        if not configured_dir and not is_local:
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors reach"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="spokehouse-"))
    return sc.getCheckpointDir()


def new_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path for a new scratch directory on shared storage."""
    return f"{get_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def is_scratch(spark: SparkSession, path: str) -> bool:
    """Return whether a path is inside this application's scratch directory."""
    root = spark.sparkContext.getCheckpointDir()
    return root is not None and Folder(spark, path).uri.startswith(
        f"{Folder(spark, root).uri}/"
    )


class Workspace:
    """A per-job scratch directory, and the only place where the library deletes files.

    Everything in it was written by the job that owns this object.
    """

    def __init__(self, spark: SparkSession, prefix: str):
        self._spark = spark
        self.path = Folder(spark, new_scratch_dir(spark, prefix)).uri

    def remove(self, path: str) -> None:
        uri = Folder(self._spark, path).uri
        if not uri.startswith(f"{self.path}/"):
            raise PermissionError(f"{path} was not written by this job")
        target = getattr(self._spark._jvm, "org.apache.hadoop.fs.Path")(uri)
        target.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(
            target, True
        )


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly compute ``rows`` once and truncate the lineage with a reliable checkpoint."""
    get_scratch_root(rows.sparkSession)
    return rows.checkpoint()


def materialize_as_parquet(rows: DataFrame, **options: str) -> DataFrame:
    """Like :func:`materialize`, but uses Parquet: slower to write and faster to scan repeatedly."""
    path = new_scratch_dir(rows.sparkSession, "rows")
    rows.write.options(**options).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
