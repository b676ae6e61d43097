"""Quality classifier: perplexity under an interpolated modified Kneser-Ney n-gram model.

The model is trained on trusted text. It works on UTF-8 bytes, so it needs no vocabulary, has
no unknown words and covers every script. Counts, discounts and probabilities are tables that
Spark joins and groups; the probability of every n-gram that occurs anywhere in the corpus is
worked out once. Each document's perplexity is then compared with a quantile of the trusted
documents in its language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ORDER = 5
START = b"\n" * (ORDER - 1)
FLUSH_BYTES = 2_000_000
SHARD_ROWS = 4_000_000
FILTER_BITS = 1 << 26
TRUSTED_SHARE_KEPT = 0.99
TOLERANCE = 1.1
HELD_OUT_PART = 4


def byte_ngrams(raw: bytes) -> np.ndarray:
    """The n-gram that ends at each byte of a text, packed big-endian into one number each."""
    data = np.frombuffer(START + raw, dtype=np.uint8).astype(np.int64)
    count = len(raw)
    codes = np.zeros(count, dtype=np.int64)
    for k in range(ORDER):
        codes = codes << 8 | data[k : k + count]
    return codes


def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts into (gram, n), summed over stretches of text before they are shuffled."""
    waiting, size = [], 0

    def flush() -> pa.RecordBatch:
        codes, counts = np.unique(np.concatenate(waiting), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(codes), pa.array(counts)], ["gram", "n"])

    for batch in batches:
        for text in batch.column(0):
            codes = byte_ngrams(text.as_py())
            waiting.append(codes)
            size += len(codes)
            if size > FLUSH_BYTES:
                yield flush()
                waiting, size = [], 0
    if waiting:
        yield flush()


def ngram_counts(texts: DataFrame) -> DataFrame:
    raw = texts.select(F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    return raw.mapInArrow(count_ngrams, "gram bigint, n bigint").groupBy("gram").agg(F.sum("n").alias("n"))


def rows_of(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of `docs` whose doc_id is in `ids`, without shuffling the texts of most others.

    A bitmap of hashed ids, 8 MB whatever their number, drops most other rows where they are read;
    the join then decides. It is an inner join on distinct ids, as Spark would move a semi-join
    before the bitmap.
    """
    spot = F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_BITS)) + 1
    bitmap = (
        ids.select(spot.alias("spot")).groupBy(F.bitmap_bucket_number("spot").alias("_bucket"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("spot")).alias("_bits"))
    )
    byte = F.conv(F.hex(F.expr("substring(_bits, cast(_bit div 8 as int) + 1, 1)")), 16, 10).cast("int")
    likely = (
        docs.withColumn("_bucket", F.bitmap_bucket_number(spot)).withColumn("_bit", F.bitmap_bit_position(spot))
        .join(F.broadcast(bitmap), "_bucket")
        .filter(F.getbit(byte, (F.col("_bit") % 8).cast("int")) == 1)
    )
    return likely.select(docs.columns).join(ids.select("doc_id").distinct(), "doc_id")


def suffix(gram: str, order: int) -> Column:
    """The last `order` bytes of a packed n-gram."""
    return F.col(gram).bitwiseAND(F.lit((1 << 8 * order) - 1))


def discounted(counts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Modified Kneser-Ney discounting of one order: (gram, p) and (context, backoff).

    The three discounts follow from how many n-grams were counted once, twice, three and four times.
    """
    ones, twos, threes, fours = counts.agg(*[F.count(F.when(F.col("n") == k, 1)) for k in (1, 2, 3, 4)]).first()
    share = ones / (ones + 2 * twos) if ones else 0.5
    steps = [k - (k + 1) * share * after / now if now and after else share for k, now, after in ((1, ones, twos), (2, twos, threes), (3, threes, fours))]
    cuts = [min(max(step, 0.05), k - 0.05) for k, step in enumerate(steps, 1)]
    taken = F.when(F.col("n") == 1, cuts[0]).when(F.col("n") == 2, cuts[1]).otherwise(cuts[2])
    cut = counts.withColumn("taken", taken).withColumn("context", F.shiftright("gram", 8))
    totals = cut.groupBy("context").agg(F.sum("n").alias("total"), F.sum("taken").alias("left_over"))
    grams = cut.join(totals, "context").select("gram", ((F.col("n") - F.col("taken")) / F.col("total")).alias("p"))
    return grams, totals.select("context", (F.col("left_over") / F.col("total")).alias("backoff"))


def gram_scores(trusted: DataFrame, wanted: DataFrame) -> DataFrame:
    """The log probability of the last byte of each wanted n-gram after the bytes before it.

    The highest order uses plain counts. Each lower order counts in how many contexts an n-gram was
    seen: the distinct n-grams one byte longer that end in it.
    """
    counts = trusted
    scored = wanted.select("gram").withColumn("p", F.lit(0.0)).withColumn("open", F.lit(1.0))
    for order in range(ORDER, 0, -1):
        grams, contexts = discounted(counts)
        grams, contexts = grams.withColumnsRenamed({"gram": "part", "p": "own"}), contexts.withColumnRenamed("context", "before")
        scored = (
            scored.withColumn("part", suffix("gram", order)).withColumn("before", F.shiftright("part", 8))
            .join(grams, "part", "left").join(contexts, "before", "left")
            .select(
                "gram",
                (F.col("p") + F.col("open") * F.coalesce("own", F.lit(0.0))).alias("p"),
                (F.col("open") * F.coalesce("backoff", F.lit(1.0))).alias("open"),
            )
        )
        if order > 1:
            counts = counts.select(suffix("gram", order - 1).alias("gram")).groupBy("gram").agg(F.count("*").alias("n")).checkpoint()
    return scored.select("gram", F.log(F.col("p") + F.col("open") / 256).cast("float").alias("logp"))


def shard_sums(docs: DataFrame, keys: np.ndarray, values: np.ndarray) -> DataFrame:
    """For each document the summed log probabilities of those of its n-grams that are in one shard."""
    shard = docs.sparkSession.sparkContext.broadcast((keys, values))

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, values = shard.value
        padded = np.append(keys, np.iinfo(np.int64).max)
        known = np.append(values, np.float32(0))
        for batch in batches:
            sizes, sums = [], []
            texts = batch.column(3)
            at = 0
            while at < len(texts):  # texts are looked up together, a few megabytes at a time
                codes, held = [], 0
                while at < len(texts) and held < FLUSH_BYTES:
                    codes.append(byte_ngrams(texts[at].as_py()))
                    held += len(codes[-1])
                    at += 1
                joined = np.concatenate(codes)
                distinct, where = np.unique(joined, return_inverse=True)
                place = np.searchsorted(keys, distinct)
                found = np.where(padded[place] == distinct, known[place], np.float32(0)).astype(np.float64)
                lengths = np.array([len(c) for c in codes])
                upto = np.append(0.0, np.cumsum(found[where]))
                ends = np.cumsum(lengths)
                sizes += lengths.tolist()
                sums += (upto[ends] - upto[ends - lengths]).tolist()
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(sizes, pa.int64()), pa.array(sums, pa.float64())],
                                             ["doc_id", "lang", "text_hash", "n_bytes", "logp"])

    return docs.mapInArrow(total, "doc_id bigint, lang string, text_hash bigint, n_bytes bigint, logp double")


def score_documents(docs: DataFrame, scores: DataFrame) -> DataFrame:
    """doc_id, lang, and perplexity per byte of each document; null for an empty or null text.

    The table of scores is split into shards of at most about `SHARD_ROWS` rows. Each is sent to the
    tasks on its own and gives every document a part of its sum, so memory stays bounded however
    large the table grows.
    """
    shards = scores.count() // SHARD_ROWS + 1
    keyed = docs.select(
        "doc_id", "lang", F.xxhash64("text").alias("text_hash"), F.coalesce("text", F.lit("")).cast("binary").alias("text")
    )
    parts = None
    for k in range(shards):
        rows = scores.filter(F.pmod(F.xxhash64("gram"), F.lit(shards)) == k).toArrow()
        keys, values = rows["gram"].to_numpy(), rows["logp"].to_numpy()
        order = np.argsort(keys)
        part = shard_sums(keyed, keys[order], values[order])
        parts = part if parts is None else parts.unionByName(part)
    # Repeated rows have equal sums: average them, and keep as many rows as there were.
    whole = parts.groupBy("doc_id", "lang", "text_hash", "n_bytes").agg(
        (F.avg("logp") * shards).alias("logp"), F.expr(f"count(*) div {shards}").alias("copies")
    )
    return whole.select(
        "doc_id", "lang", F.when(F.col("n_bytes") > 0, F.exp(-F.col("logp") / F.col("n_bytes"))).alias("perplexity"),
        F.explode(F.expr("sequence(1L, copies)")).alias("copy"),
    ).drop("copy")


def classify_quality(docs: DataFrame, trusted_ids: DataFrame) -> DataFrame:
    """One row per document: doc_id, lang, perplexity, its language's limit, and `kept`.

    The model is trained on three quarters of the documents whose id is in `trusted_ids`, chosen by a
    hash of the id. The others show how well it predicts good texts that it has not seen: a
    language's limit is a high quantile of their perplexity, with some tolerance as they are few. A language
    without such documents, null included, gets the limit over all languages.
    Documents without text have no perplexity and are not kept. Repeated rows are judged alike.
    """
    ids = trusted_ids.select("doc_id").filter("doc_id is not null").distinct()
    held_out = F.pmod(F.xxhash64(F.lit("held out"), "doc_id"), F.lit(HELD_OUT_PART)) == 0
    seen = ngram_counts(docs).checkpoint()
    trusted = ngram_counts(rows_of(docs.select("doc_id", "text"), ids.filter(~held_out))).checkpoint()
    scored = score_documents(docs, gram_scores(trusted, seen).checkpoint()).checkpoint()
    limit = (F.percentile_approx("perplexity", F.lit(TRUSTED_SHARE_KEPT), F.lit(10000)) * TOLERANCE).alias("limit")
    known = scored.join(ids.filter(held_out), "doc_id", "left_semi").filter("perplexity is not null")
    by_lang = known.groupBy("lang").agg(limit)
    overall = known.agg(limit).withColumnRenamed("limit", "any_limit")
    judged = scored.join(by_lang, scored["lang"].eqNullSafe(by_lang["lang"]), "left").drop(by_lang["lang"]).crossJoin(F.broadcast(overall))
    return judged.select(
        "doc_id", "lang", "perplexity", F.coalesce("limit", "any_limit").alias("limit"),
    ).withColumn("kept", F.coalesce(F.col("perplexity") <= F.col("limit"), F.lit(False)))
