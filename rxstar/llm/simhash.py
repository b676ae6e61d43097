"""Near-duplicate detection by SimHash fingerprints that differ in at most two bits.

A 64-bit fingerprint is cut into two segments. If two fingerprints differ in at most two
bits, one segment differs in at most one, so both share one of that segment's variants with a
single bit deleted. Variants are indexed, equal ones meet, and candidates are verified on the
full distance.

Families of near copies can crowd one variant. Members of a crowded variant are not paired
with each other. They are linked through every value at most one bit away from them instead:
two fingerprints within two bits share such a value, all sharing one are within two bits of
each other, and at most 65 fingerprints can share one. This loses no link.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxstar.functions.components import connected_components
from rxstar.llm.rows import keyed_rows, row_hash

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
CROWDED = 32


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text's word shingles as a signed 64-bit number; zero without words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    if len(words) <= shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[k:] for k in range(shingle_words))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), dtype=np.uint64)
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    majority = bits.sum(axis=0, dtype=np.int64) * 2 > len(hashes)
    return int(np.packbits(majority, bitorder="little").view(np.int64)[0])


def fingerprint_column(text, shingle_words: int = SHINGLE_WORDS):
    """The fingerprint of a text column."""

    @F.arrow_udf("bigint")
    def compute(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t.as_py(), shingle_words) for t in texts], type=pa.int64())

    return compute(text.cast("binary"))


def pair_variants(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turn rows sorted by variant into verified links, or mark the members of crowded variants.

    A link is (a, b) with a < b; a member of a crowded variant comes out as (a, null). At most
    `CROWDED` fingerprints are held at a time.
    """
    current, members, crowded = None, [], False
    left: list[int] = []
    right: list[int | None] = []
    for batch in batches:
        for key, value in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if key != current:
                current, members, crowded = key, [], False
            if crowded:
                left.append(value)
                right.append(None)
                continue
            if len(members) == CROWDED:
                crowded = True
                left += [*members, value]
                right += [None] * (len(members) + 1)
                continue
            for other in members:
                if ((other ^ value) & 0xFFFFFFFFFFFFFFFF).bit_count() <= MAX_BITS:
                    left.append(min(other, value))
                    right.append(max(other, value))
            members.append(value)
        if left:
            yield pa.RecordBatch.from_arrays([pa.array(left, pa.int64()), pa.array(right, pa.int64())], ["a", "b"])
            left, right = [], []


def fingerprint_links(fingerprints: DataFrame) -> DataFrame:
    """Links (a, b) that join all distinct fingerprints `fp` reachable in steps of two bits or fewer."""
    variants = fingerprints.select("fp", F.explode(F.sequence(F.lit(0), F.lit(63))).alias("bit")).select(
        F.expr(
            "shiftleft(cast(bit as bigint), 32) | "
            "(shiftrightunsigned(fp, (bit div 32) * 32) & 4294967295L & ~shiftleft(1L, bit % 32))"
        ).alias("variant"),
        "fp",
    )
    sorted_variants = variants.repartition("variant").sortWithinPartitions("variant", "fp")
    found = sorted_variants.mapInArrow(pair_variants, "a bigint, b bigint").distinct().checkpoint()
    nearby = found.filter("b is null").select(F.col("a").alias("fp")).select(
        "fp", F.explode(F.sequence(F.lit(-1), F.lit(63))).alias("bit")
    ).select("fp", F.expr("if(bit < 0, fp, fp ^ shiftleft(1L, bit))").alias("value"))
    hubs = nearby.groupBy("value").agg(F.collect_set("fp").alias("near")).filter("size(near) > 1")
    stars = hubs.select(F.array_min("near").alias("a"), F.explode("near").alias("b")).filter("a < b")
    return found.filter("b is not null").unionByName(stars).distinct()


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """One row per document: doc_id, its row hash, fingerprint `fp`, `root` and `component_id`.

    `root` is a fingerprint that identifies the group. `component_id` is the smallest doc_id reachable
    over links, the document's own included; groups share it where ids are null or repeat.
    Null and empty texts have fingerprint zero and are linked like any other. Repeated rows fall
    into one group; a null doc_id is never the smallest unless the group has no other.
    """
    marked = docs.select("doc_id", row_hash(docs).alias("row_hash"),
                         fingerprint_column(F.col("text"), shingle_words).alias("fp")).checkpoint()
    distinct = marked.groupBy("fp").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(fingerprint_links(distinct.select("fp")))
    placed = distinct.join(roots.withColumnRenamed("node", "fp"), "fp", "left").withColumn(
        "root", F.coalesce("root", "fp")
    )
    smallest = placed.groupBy("root").agg(F.min("first_id").alias("component_id"))
    classes = placed.select("fp", "root").join(smallest, "root").select("fp", "root", "component_id")
    return marked.join(classes, "fp")


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """Keep one document of each near-duplicate group: the one with the smallest doc_id.

    Where that id occurs in several rows the smallest row hash decides, and of rows equal in
    every column one stays.
    """
    groups = near_duplicate_groups(docs)
    keep = (
        groups.withColumn("no_id", F.col("doc_id").isNull())
        .groupBy("root")
        .agg(F.min(F.struct("no_id", "doc_id", "row_hash")).alias("first"))
        .select(F.coalesce("first.doc_id", F.lit(0)).alias("id"), "first.row_hash")
    )
    kept = keyed_rows(docs).join(keep, ["id", "row_hash"], "left_semi")
    return kept.dropDuplicates(["id", "row_hash"]).select("row.*")


def near_duplicate_report(docs: DataFrame) -> DataFrame:
    """Each document's fingerprint in hexadecimal and its group."""
    return near_duplicate_groups(docs).select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )
