"""Keys and running totals for tables whose ids may repeat or be null."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def row_hash(df: DataFrame) -> Column:
    """A 64-bit hash over every column: with the id it tells rows that share an id apart.

    Only rows that are equal in every column share it, and those are interchangeable.
    """
    return F.xxhash64(*[F.col(f"`{name}`") for name in df.columns])


def keyed_rows(docs: DataFrame) -> DataFrame:
    """Each row whole in the struct `row`, so no column of it can clash, with its `id` (null: 0) and `row_hash`."""
    return docs.select(F.struct("*").alias("row"), F.coalesce("doc_id", F.lit(0)).alias("id"), row_hash(docs).alias("row_hash"))


def start_offsets(df: DataFrame, group: str, order: list[str], value: str, name: str, buckets: int = 1024) -> DataFrame:
    """Lay the rows of each group end to end in a fixed pseudo-random order; `name` is where each row starts.

    A group may hold a third of all rows, so its running total is taken in two levels: within
    hashed buckets of the group, and over the bucket totals (at most `buckets` per group).
    """
    spread = df.withColumn("_mix", F.xxhash64(F.lit("order"), *order)).withColumn("_bucket", F.pmod("_mix", F.lit(buckets)))
    totals = spread.groupBy(group, "_bucket").agg(F.sum(value).alias("_total"))
    before = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(group, "_bucket", F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_base"))
    inside = Window.partitionBy(group, "_bucket").orderBy("_mix", *order).rowsBetween(Window.unboundedPreceding, -1)
    local = spread.withColumn("_inner", F.coalesce(F.sum(value).over(inside), F.lit(0)))
    placed = local.join(totals, [group, "_bucket"])
    return placed.withColumn(name, F.col("_base") + F.col("_inner")).drop("_mix", "_bucket", "_base", "_inner")
