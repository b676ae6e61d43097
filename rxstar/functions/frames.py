"""Small DataFrame helpers shared by operators."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxstar.sources.tables import shared_root


def with_scalars(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row global aggregate (counts, maxima) to every row of `df`.

    `one_row` must be a global aggregate (no grouping keys), which Spark guarantees to
    return exactly one row; broadcasting it is therefore bounded, and every row of `df`
    meets exactly one partner.
    """
    return df.crossJoin(F.broadcast(one_row))


def combine_single_rows(*frames: DataFrame) -> DataFrame:
    """Put the columns of several one-row global aggregates side by side, as one row."""
    return reduce(with_scalars, frames)


def with_positions(df: DataFrame, order: list, name: str = "position", dtype: str = "bigint") -> DataFrame:
    """Number the rows of `df` 1, 2, ... in `order` without funnelling them through one task.

    Rows are range-partitioned on the order and sorted within each partition, so partition
    i holds a contiguous slice of the order. monotonically_increasing_id then carries the
    partition index (upper bits) and the row's index inside its sorted partition (lower 33
    bits). The tagged rows are checkpointed to the shared checkpoint folder before they are
    counted: range bounds come from sampling, and two evaluations of the range shuffle
    could otherwise split the rows differently. A per-partition count, whose size is the
    number of partitions and so is safe to broadcast, gives each partition's starting
    offset. `order` must end in a unique key so that the numbering is deterministic.
    """
    shared_root(df.sparkSession)
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order)
    tagged = ranged.withColumn("_mid", F.monotonically_increasing_id()).checkpoint(eager=True)
    tagged = tagged.withColumn("_part", F.shiftright(F.col("_mid"), 33)).withColumn(
        "_local", F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1))
    )
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    out = tagged.join(F.broadcast(offsets), "_part", "inner")
    return out.withColumn(name, (F.col("_offset") + F.col("_local") + 1).cast(dtype)).drop(
        "_mid", "_part", "_local", "_offset"
    )


def first_k_positions(df: DataFrame, order: list, k: int, name: str = "position", dtype: str = "int") -> DataFrame:
    """The first k rows of an order numbered 1..k; the ordered limit runs as a per-partition top-k."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast(dtype))
