"""Session tuning that keeps task size constant as the input grows.

Spark sizes tasks by compressed bytes. Feed rows expand about 20x when sorted or grouped, so a task
of the default size holds millions of rows and spills.
"""

from __future__ import annotations

import math
import re
import threading

from pyspark.sql import SparkSession

from spokehouse.storage.files import Folder

TASK_BYTES_SETTING = "spark.spokehouse.maxTaskBytes"
DEFAULT_TASK_BYTES = "8m"

# Spark's partition size settings, each with its upper limit as a multiple of the task size.
_SIZE_SETTING_FACTORS = {
    "spark.sql.files.maxPartitionBytes": 1,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 1,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 2,
}
_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"

# Spark uses the initial partition count only when both AQE and coalescing are enabled.
_INITIAL_PARTITIONS_SETTING = (
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
)
_COALESCE_SETTINGS = (
    "spark.sql.adaptive.enabled",
    "spark.sql.adaptive.coalescePartitions.enabled",
)

# Both settings are fixed at application startup.
SKEWED_BLOCKS_SETTING = "spark.shuffle.accurateBlockSkewedFactor"
_HIGHLY_COMPRESS_SETTING = "spark.shuffle.minNumPartitionsToHighlyCompress"

# Approximate ratio of shuffle size to Parquet size for the same rows.
_SHUFFLE_GROWTH_FACTOR = 3

_lock = threading.Lock()


def get_max_task_bytes(spark: SparkSession) -> int:
    """Return the session's maximum input size per task, in compressed bytes."""
    return _bytes(spark.conf.get(TASK_BYTES_SETTING, DEFAULT_TASK_BYTES))


def tune_task_size(spark: SparkSession, input_bytes: int) -> None:
    """Configure the session to split this much input into ``spark.spokehouse.maxTaskBytes`` tasks.

    Queries run lazily, so the settings are not restored. Settings that already produce smaller
    tasks are preserved, and nothing changes if the input fits in one task.
    """
    conf = spark.conf
    task_bytes = get_max_task_bytes(spark)
    if input_bytes <= task_bytes:
        return
    num_partitions = _cap_partitions_for_skew_detection(
        spark, math.ceil(input_bytes * _SHUFFLE_GROWTH_FACTOR / task_bytes)
    )
    with _lock:
        for name, factor in _SIZE_SETTING_FACTORS.items():
            if _bytes(conf.get(name)) > factor * task_bytes:
                conf.set(name, factor * task_bytes)
        can_coalesce = all(
            conf.get(name).strip().lower() == "true" for name in _COALESCE_SETTINGS
        )
        active_setting = (
            _INITIAL_PARTITIONS_SETTING if can_coalesce else _PARTITIONS_SETTING
        )
        if (
            int(conf.get(active_setting, None) or conf.get(_PARTITIONS_SETTING))
            < num_partitions
        ):
            conf.set(active_setting, num_partitions)


def tune_task_size_for_files(spark: SparkSession, path: str) -> None:
    """Call :func:`tune_task_size` with the size of the file or directory at ``path``."""
    folder = Folder(spark, path)
    if folder.holds(folder.uri):
        tune_task_size(spark, folder.size(folder.uri))


def exceeds_one_task(spark: SparkSession, path: str) -> bool:
    """Return whether the file or directory at ``path`` exceeds the maximum task size."""
    folder = Folder(spark, path)
    return folder.holds(folder.uri) and folder.size(folder.uri) > get_max_task_bytes(
        spark
    )


def _cap_partitions_for_skew_detection(spark: SparkSession, num_partitions: int) -> int:
    """Cap the partition count so that AQE can still detect a skewed key.

    Above the cap, Spark records only the average shuffle block size unless it is configured to
    track skewed blocks too. A single task would then join all rows of a hot key.
    """
    startup_conf = spark.sparkContext.getConf()
    if float(startup_conf.get(SKEWED_BLOCKS_SETTING, "-1")) > 0:
        return num_partitions
    return min(num_partitions, int(startup_conf.get(_HIGHLY_COMPRESS_SETTING, "2000")))


def _bytes(size: str) -> int:
    number, unit = re.fullmatch(r"(\d+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(number) * 1024 ** " kmgtp".index(unit)
