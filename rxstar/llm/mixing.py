"""Mixing sources to target weights with a low-discrepancy schedule.

Every source gets a target in words. Its documents are shuffled, laid end to end and cut into
blocks of equal size, going round again where the target exceeds the source. The mix is a row
of slots, one per block: slot k sits at a golden-ratio lattice point, mapped to a source
through the cumulative weights, so every stretch of the mix holds each source in proportion.
The r-th slot of a source takes its r-th block. The mixed documents come in the order of the slots.
"""

from __future__ import annotations

import re
from math import gcd, sqrt

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxstar.llm.rows import keyed_rows, row_hash, start_offsets

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
MAX_EPOCHS = 3
BLOCK_WORDS = 4096
SLOT_CHUNK = 65536
CELLS = 4096


def source_targets(sizes: DataFrame, weights: tuple = WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """One row per source: its rank by name, size and target in words.

    Sources in code-point order, null last, get the weights in turn. The targets share out all
    words by weight, but stop at `max_epochs` times the source's own size; the excess is shared
    by weight among the others until none is above. In the order of limit over weight, that
    level has a closed form: all sources before it stop at their limit, the rest share what is left.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    sources = (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("source_rank", F.row_number().over(by_name))
        .withColumn("weight", F.element_at(cycle, (F.col("source_rank") - 1) % len(weights) + 1))
        .withColumn("limit", F.col("source_size") * F.lit(float(max_epochs)))
        .withColumn("ratio", F.col("limit") / F.col("weight"))
    )
    by_ratio = Window.orderBy("ratio", "source_rank")
    everything = Window.partitionBy()
    return (
        sources.withColumn("total", F.sum("source_size").over(everything))
        .withColumn("stopped", F.coalesce(F.sum("limit").over(by_ratio.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
        .withColumn("open_weight", F.sum("weight").over(by_ratio.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("level", (F.col("total") - F.col("stopped")) / F.col("open_weight"))
        .withColumn("level", F.min(F.when(F.col("level") <= F.col("ratio"), F.struct("ratio", "source_rank", "level"))).over(everything)["level"])
        .withColumn("target", F.least("limit", F.coalesce(F.col("level"), F.lit(float("inf"))) * F.col("weight")))
        .withColumn("quota", F.round("target").cast("bigint"))
        .select("source", "source_rank", "source_size", "target", "quota")
    )


def schedule_slots(sources: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The slots of the mix: slot number, source_rank, and which block of that source it takes.

    With M slots in all, slot k sits at point k * g mod M, where g is the whole number next to
    M over the golden ratio that shares no factor with M. Each point is hit once, so each source
    gets exactly the slots its quota needs. Products k * g are decimals, as they outgrow 64 bits.
    """
    spark = sources.sparkSession
    needed = sources.withColumn("slots", F.ceil(F.col("quota") / F.lit(block_words)).cast("bigint")).filter("slots > 0")
    upto = Window.orderBy("source_rank")
    spans = needed.withColumn("high", F.sum("slots").over(upto)).withColumn("low", F.col("high") - F.col("slots"))
    count = spans.agg(F.coalesce(F.max("high"), F.lit(0))).first()[0]
    step = max(1, round(count * (sqrt(5) - 1) / 2))
    while gcd(step, count) > 1:
        step += 1
    width = count // CELLS + 1
    cells = spans.select("source_rank", "low", "high", F.explode(F.expr(f"sequence(low div {width}, (high - 1) div {width})")).alias("cell"))
    point = F.expr(f"cast(cast(id as decimal(19)) * {step}BD % {max(count, 1)}BD as bigint)")
    points = spark.range(count).select(F.col("id").alias("slot"), point.alias("point"))
    placed = (
        points.withColumn("cell", F.expr(f"point div {width}"))
        .join(cells, "cell")
        .filter("low <= point and point < high")
        .select("slot", "source_rank", F.expr(f"slot div {SLOT_CHUNK}").alias("chunk"))
    )
    chunks = placed.groupBy("source_rank", "chunk").count()
    before = Window.partitionBy("source_rank").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunks.select("source_rank", "chunk", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("base"))
    inside = Window.partitionBy("source_rank", "chunk").orderBy("slot")
    return (
        placed.withColumn("inner", F.row_number().over(inside) - 1)
        .join(chunks, ["source_rank", "chunk"])
        .select("slot", "source_rank", (F.col("base") + F.col("inner")).alias("block"))
    )


def plan_mix(docs: DataFrame, block_words: int = BLOCK_WORDS) -> tuple[DataFrame, DataFrame]:
    """Plan the mix of all documents: (one row per document, one row per piece taken).

    Documents: doc_id, row_hash, size, source_rank, source_size, target, and `start`, where the
    document begins in its source's shuffled words. Pieces: source_rank, start, slot, `place` (how
    many words of the slot come before), and which words `first_word` to `first_word + words - 1` of
    the document the slot takes. Documents without words, a null text included, have no piece. Null
    sources form one source.
    """
    sizes = docs.select(
        "doc_id", "source", row_hash(docs).alias("row_hash"), F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint").alias("size")
    ).checkpoint()
    sources = source_targets(sizes).checkpoint()
    ranked = sizes.join(sources, sizes["source"].eqNullSafe(sources["source"])).drop("source")
    placed = start_offsets(ranked, "source_rank", ["doc_id", "row_hash"], "size", "start").checkpoint()
    rounds = (
        placed.filter("size > 0 and start < quota")
        .select("*", F.explode(F.expr("sequence(0L, (quota - 1 - start) div source_size)")).alias("round"))
        .withColumn("from", F.expr("round * source_size + start"))
        .withColumn("to", F.expr("least(from + size, quota)"))
    )
    cut = rounds.select(
        "source_rank", "start", "from", "to", F.explode(F.expr(f"sequence(from div {block_words}, (to - 1) div {block_words})")).alias("block")
    )
    taken = cut.join(schedule_slots(sources, block_words), ["source_rank", "block"])
    pieces = taken.select(
        "source_rank", "start", "slot",
        F.expr(f"greatest(from, block * {block_words}) - block * {block_words}").alias("place"),
        F.expr(f"greatest(from, block * {block_words}) - from").alias("first_word"),
        F.expr(f"least(to, (block + 1) * {block_words}) - greatest(from, block * {block_words})").alias("words"),
    )
    return placed, pieces


def mix_report(docs: DataFrame) -> DataFrame:
    """Per document: its size, its source's size and target, and how many of its words the mix takes."""
    placed, pieces = plan_mix(docs)
    taken = pieces.groupBy("source_rank", "start").agg(F.sum("words").alias("taken"))
    used = placed.filter("size > 0").join(taken, ["source_rank", "start"], "left")
    columns = ["doc_id", "size", "source_size", "target"]
    return used.select(*columns, F.coalesce("taken", F.lit(0)).alias("taken")).unionByName(
        placed.filter("size = 0").select(*columns, F.lit(0).cast("bigint").alias("taken"))
    )


def cut_words(text: str, first: int, count: int) -> str:
    """The stretch of a text from one word to another, with the blanks after its words."""
    starts = [m.start() for m in re.finditer(WORD, text)]
    begin = starts[first] if first else 0
    return text[begin : starts[first + count]] if first + count < len(starts) else text[begin:]


def mix_documents(docs: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The mixed corpus with the columns of `docs`: each row is a document, or a piece of one, as often as taken.

    The rows are in the order of the schedule, within and across partitions, so every stretch of them
    holds the sources in proportion and the repeats of a document lie far apart.
    Pieces of a document cut by a block border add up to its text; `n_chars`, if there, follows the piece.
    """

    @F.arrow_udf("string")
    def cut(texts: pa.Array, first: pa.Array, count: pa.Array) -> pa.Array:
        cuts = [cut_words(t.as_py(), a.as_py(), n.as_py()) if t.is_valid else None for t, a, n in zip(texts, first, count)]
        return pa.array(cuts, type=pa.string())

    placed, pieces = plan_mix(docs, block_words)
    keys = placed.filter("size > 0").withColumn("id", F.coalesce("doc_id", F.lit(0)))
    chosen = pieces.join(keys, ["source_rank", "start"]).select("id", "row_hash", "slot", "place", "first_word", "words", "size")
    mixed = keyed_rows(docs).dropDuplicates(["id", "row_hash"]).join(chosen, ["id", "row_hash"])
    # Only texts that are cut go to Python; the others are null there and stay as they are.
    mixed = mixed.withColumn("part", cut(F.when(F.col("words") < F.col("size"), F.col("row.text")), "first_word", "words"))
    row = F.col("row").withField("text", F.coalesce("part", "row.text"))
    if "n_chars" in docs.columns:
        length = F.length("part").cast(docs.schema["n_chars"].dataType)
        row = row.withField("n_chars", F.coalesce(length, "row.n_chars"))
    ordered = mixed.select("slot", "place", row.alias("row")).repartitionByRange("slot", "place").sortWithinPartitions("slot", "place")
    return ordered.select("row.*")
