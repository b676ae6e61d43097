"""Streaming scans of the tables: files of a table arrive over time and are read with the
declared schema."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from rxstar.sources.tables import schema_of, table_path


# How much of a table one batch reads at most. A batch has fixed costs, so their number follows the data, not its
# files. Files of the same age may be read in any order, which matters less the more of them share a batch.
BATCH_BYTES = 1024 * 1024 * 1024


def stream_table(spark: SparkSession, location: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """A streaming scan of table `name` at `location`.

    A table stored as a folder is read as the files arriving in it. A table stored as a
    single local file is read from its parent folder restricted to that file name. A batch takes
    `files_per_batch` files or, without that, files of up to BATCH_BYTES together.
    """
    reader = spark.readStream.schema(schema_of(name))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option("maxBytesPerTrigger", BATCH_BYTES)
    path = table_path(location, name)
    if os.path.isfile(path):
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return reader.parquet(path)
