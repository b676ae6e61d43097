"""Pharmacies that were probably entered more than once.

Comparing all pharmacies of a city with each other would grow with the square of its size. Instead each
text is cut into one piece more than the edits allowed: whatever the edits, one piece stays whole
and moves by no more places than there are edits. So only pharmacies that share such a piece, in texts
of nearly the same length, are compared letter by letter.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from rxstar.functions.components import connected_components
from rxstar.sources.tables import shared_root

COMPARED = ["name", "address_line1", "city", "state"]


def plain(text: str | None) -> str:
    """Lower-case letters and digits of a text, without accents."""
    parts = unicodedata.normalize("NFD", (text or "").lower())
    return "".join(c for c in parts if unicodedata.category(c)[0] == "L" or unicodedata.category(c) == "Nd")


@F.pandas_udf(StringType())
def plain_text(texts: pd.Series) -> pd.Series:
    return texts.map(plain)


def _pieces(length: Column, edits: int) -> Column:
    """(piece, start, size) of the edits + 1 pieces that a text of this length is cut into."""
    count = edits + 1
    start = lambda i: F.floor(length * i / count).cast("int")
    return F.array(*[F.struct(F.lit(i).alias("piece"), start(i).alias("start"), (start(i + 1) - start(i)).alias("size")) for i in range(count)])


def alike_texts(texts: DataFrame, edits: int) -> DataFrame:
    """Pairs (a, b) of ids of `texts` (id, city, state, text) in one place whose texts are at most `edits` edits apart."""
    rows = texts.withColumn("length", F.length("text"))
    key = ["city", "state", "length", "piece", "part"]
    cut = rows.withColumn("p", F.explode(_pieces(F.col("length"), edits)))
    index = cut.select("city", "state", "length", "p.piece", F.substr("text", F.col("p.start") + 1, F.col("p.size")).alias("part"), F.col("id").alias("a"), F.col("text").alias("a_text"))
    # A text looks for the pieces of texts as long as itself or shorter, in every place they may have moved to.
    lengths = F.sequence(F.greatest(F.col("length") - edits, F.lit(1)), F.col("length"))
    sought = rows.withColumn("other", F.explode(lengths)).withColumn("p", F.explode(_pieces(F.col("other"), edits)))
    sought = sought.withColumn("at", F.explode(F.sequence(F.greatest(F.col("p.start") - edits, F.lit(0)), F.col("p.start") + edits)))
    sought = sought.filter(F.col("at") + F.col("p.size") <= F.col("length")).select(
        "city", "state", F.col("other").alias("length"), "p.piece", F.substr("text", F.col("at") + 1, F.col("p.size")).alias("part"), F.col("id").alias("b"), F.col("text").alias("b_text"),
    ).distinct()
    near = F.levenshtein("a_text", "b_text", edits) >= 0
    return index.join(sought, key).filter((F.col("a") != F.col("b")) & near).select("a", "b").distinct()


def find_duplicate_pharmacies(pharmacies: DataFrame, max_edits: int = 2) -> DataFrame:
    """Groups of two or more pharmacies linked by equal places and nearly equal names and addresses.

    Pharmacies that read alike are one text from the start, so many copies make no pairs. A pharmacy
    without letters or digits in its name or its address is in no group.
    """
    shared_root(pharmacies.sparkSession)
    read = pharmacies.select("id", *[plain_text(c).alias(c) for c in COMPARED]).filter("name != '' and address_line1 != ''")
    rows = read.select(F.col("id").alias("pharmacy_id"), "city", "state", F.concat("name", "address_line1").alias("text")).checkpoint()
    texts = rows.groupBy("city", "state", "text").agg(F.min("pharmacy_id").alias("id"))
    groups = connected_components(alike_texts(texts, max_edits))
    members = rows.join(texts, ["city", "state", "text"]).join(groups, F.col("id") == F.col("node"), "left")
    members = members.select("pharmacy_id", F.coalesce("root", "id").alias("group_id"))
    sizes = members.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size")).filter("group_size > 1")
    return members.join(sizes, "group_id").select("pharmacy_id", "group_id", "group_size")
