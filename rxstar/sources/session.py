"""Session settings the jobs are designed for, sized from the volume of input data."""

from __future__ import annotations

import math
import os
import shutil
import tempfile

from pyspark.sql import SparkSession

TARGET_PARTITION_BYTES = 256 * 1024 * 1024


def recommended_conf(input_bytes: int, cores: int) -> dict[str, str]:
    """Settings for a run over `input_bytes` of Parquet on `cores` executor cores.

    - Shuffle partitions: enough for about 256 MB per partition before AQE coalesces, and
      at least two waves of tasks over the cores, so partitions fit executor memory without
      spilling much at large scale and small runs are not over-split.
    - AQE with skew-join splitting and partition coalescing, so hot products or pharmacies
      do not leave one task behind, and small shuffles are merged.
    - Scan splits of 256 MB, and UTC for the session, since stored times are UTC.
    """
    partitions = max(2 * cores, math.ceil(input_bytes / TARGET_PARTITION_BYTES))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(TARGET_PARTITION_BYTES),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.files.maxPartitionBytes": str(TARGET_PARTITION_BYTES),
        "spark.sql.session.timeZone": "UTC",
    }


def apply_conf(spark: SparkSession, conf: dict[str, str]) -> None:
    """Set runtime SQL settings on a session."""
    for key, value in conf.items():
        spark.conf.set(key, value)


SHIPPED: set[str] = set()  # applications whose workers have the package


def ship_package(spark: SparkSession) -> None:
    """Send this package to the Python workers, which need it for jobs with Python functions."""
    context = spark.sparkContext
    if context.applicationId not in SHIPPED:
        package = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
        archive = os.path.join(tempfile.mkdtemp(prefix="rxstar-package-"), "rxstar")
        context.addPyFile(shutil.make_archive(archive, "zip", os.path.dirname(package), os.path.basename(package)))
        SHIPPED.add(context.applicationId)
