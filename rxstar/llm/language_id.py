"""Language identification by rank-order profiles of character n-grams.

A language's profile is its most frequent n-grams (one to three letters, word borders
included) in rank order. A document's own ranking is compared with each profile: the
out-of-place distance sums how far each of its n-grams is from its rank there, an n-gram
missing from the profile counting as the full profile length. The nearest language wins.
"""

from __future__ import annotations

import sys
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PROFILE_SIZE = 400
FLUSH_TRIGRAMS = 8_000_000
UNDETERMINED = "und"

# What each code point counts as: letters as themselves, all others as a blank.
POINTS = np.arange(sys.maxunicode + 1, dtype="<u4")
LETTERS = np.where(np.strings.isalpha(POINTS.view("<U1")), POINTS, np.uint32(32))


def letters_only(text: str) -> np.ndarray:
    """Code points of the lower-cased text, each run of other characters turned into one blank."""
    points = LETTERS[np.frombuffer((" " + text.lower() + " ").encode("utf-32-le", "replace"), dtype="<u4")]
    letter = points != 32
    return points[letter | np.append(True, letter[:-1])].astype(np.int64)


def trigram_codes(points: np.ndarray) -> np.ndarray:
    """The three characters from each place on, packed in 63 bits; past the end they are zeros."""
    points = np.append(points, [0, 0])
    return points[:-2] << 42 | points[1:-1] << 21 | points[2:]


def ngram_counts(trigrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of one to three characters, in order of their codes, and their counts; lone blanks are left out.

    Shorter n-grams are the beginnings of trigrams, so only these are sorted; the others' counts are sums of theirs.
    """
    codes, counts = np.unique(trigrams, return_counts=True)
    found = [(codes, counts)]
    for _ in range(2):
        codes = codes >> 21
        first = np.flatnonzero(np.append(True, codes[1:] != codes[:-1]))
        codes, counts = codes[first], np.add.reduceat(counts, first)
        found.insert(0, (codes, counts))
    codes, counts = (np.concatenate(parts) for parts in zip(*found))
    whole = (codes & 0x1FFFFF != 0) & (codes != 32)
    return codes[whole], counts[whole]


def ranked_ngrams(text: str) -> np.ndarray:
    """A text's most frequent n-grams, the most frequent first, ties by code; empty without letters."""
    codes, counts = ngram_counts(trigram_codes(letters_only(text)))
    return codes[np.argsort(-counts, kind="stable")[:PROFILE_SIZE]]


def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (lang, text) into (lang, ngram, n), summed over stretches of text before they are shuffled."""
    waiting: dict[str, list[np.ndarray]] = defaultdict(list)
    size = 0

    def flush(lang: str) -> pa.RecordBatch:
        codes, counts = ngram_counts(np.concatenate(waiting.pop(lang)))
        return pa.RecordBatch.from_arrays([pa.array([lang] * len(codes)), pa.array(codes), pa.array(counts)], ["lang", "ngram", "n"])

    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            trigrams = trigram_codes(letters_only(text.as_py()))
            waiting[lang].append(trigrams)
            size += len(trigrams)
            if size > FLUSH_TRIGRAMS:
                yield from map(flush, list(waiting))
                size = 0
    yield from map(flush, list(waiting))


def learn_profiles(labelled: DataFrame) -> DataFrame:
    """The profile of each language: rows (lang, ngram, place), from all rows with a text and a lang."""
    counts = (
        labelled.select("lang", "text").filter("lang is not null and text is not null")
        .mapInArrow(count_ngrams, "lang string, ngram bigint, n bigint")
        .groupBy("lang", "ngram").agg(F.sum("n").alias("n"))
    )
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "ngram"))
    return counts.withColumn("place", place).filter(F.col("place") <= PROFILE_SIZE).select("lang", "ngram", "place")


class Profiles:
    """Profiles as one table of places: a row per n-gram, a column per language."""

    def __init__(self, rows: list[tuple[str, int, int]]):
        self.langs = sorted({lang for lang, _, _ in rows})
        self.codes = np.unique(np.array([code for _, code, _ in rows], dtype=np.int64))
        self.places = np.full((len(self.codes) + 1, len(self.langs)), -1, dtype=np.int64)
        columns = {lang: k for k, lang in enumerate(self.langs)}
        for lang, code, place in rows:
            self.places[np.searchsorted(self.codes, code), columns[lang]] = place - 1

    def nearest(self, text: str | None) -> tuple[str, float]:
        """The nearest language, ties to the first by name, and 1 less its share of the largest distance."""
        ranked = ranked_ngrams(text or "")
        if not len(ranked) or not self.langs:
            return UNDETERMINED, 0.0
        at = np.searchsorted(self.codes, ranked)
        at[np.append(self.codes, -1)[at] != ranked] = len(self.codes)
        places = self.places[at]
        apart = np.abs(places - np.arange(len(ranked))[:, None])
        distance = np.where(places < 0, PROFILE_SIZE, apart).sum(axis=0)
        best = int(distance.argmin())
        return self.langs[best], 1 - float(distance[best]) / (PROFILE_SIZE * len(ranked))


def identify_language(docs: DataFrame, profiles: DataFrame) -> DataFrame:
    """Add `lang_pred` and `score` (0 to 1) to every row, from its text alone.

    Null texts and texts without a letter get `und` and 0. The profiles, `PROFILE_SIZE` rows a
    language, are sent to every task. Existing columns of these names are replaced.
    """
    model = Profiles([tuple(row) for row in profiles.select("lang", "ngram", "place").collect()])

    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        found = [model.nearest(text.as_py()) for text in texts]
        return pa.StructArray.from_arrays(
            [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())], ["lang_pred", "score"]
        )

    others = F.struct(*[F.col(f"`{name}`") for name in docs.columns if name not in ("lang_pred", "score")])
    return docs.select(others.alias("row"), predict("text").alias("found")).select("row.*", "found.*")


def language_report(docs: DataFrame) -> DataFrame:
    """Predict every document's language with profiles learned from the part that is not held out.

    A quarter of the documents, by a checksum of the id, is held out to measure accuracy. A null
    id is not held out.
    """
    marked = docs.withColumn("held_out", F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False)))
    profiles = learn_profiles(marked.filter(~F.col("held_out")))
    return identify_language(marked.select("doc_id", "held_out", "text"), profiles).select("doc_id", "held_out", "lang_pred", "score")
