"""Rule-based quality filter: word counts, repeated passages, and bands of compression ratios.

Repetitive text compresses far better than prose of its length and random text hardly at
all, so a document is kept when the zstandard ratio of its whole text, and of nearly all of
its fixed-size chunks, lies within the band for that length.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest length in UTF-8 bytes, lowest and highest accepted ratio of raw to compressed size.
# Short texts carry a fixed cost in the compressed form, so their limits are lower. The lower limits lie
# above the ratios of base64 and of random letters and digits, and below those of clean English, German,
# French and Spanish. Under 192 bytes these overlap, so nothing is too random there.
RATIO_BANDS = (
    (192, 0.0, 2.6),
    (256, 1.145, 2.6),
    (384, 1.22, 3.0),
    (512, 1.27, 3.0),
    (768, 1.33, 3.0),
    (1024, 1.36, 3.0),
    (2048, 1.42, 3.5),
    (4096, 1.45, 3.5),
    (16384, 1.48, 4.5),
    (float("inf"), 1.5, 6.0),
)
CHUNK_BYTES = 4096
MAX_ODD_SHARE = 0.3
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
SYMBOLS = "#*$%&|<>"
BLANKS = " \t\n\v\f\r"

MEASURES = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
    "ratio double, odd_chunk_share double, base_failed boolean, kept boolean"
)
ARROW_TYPES = {"bigint": pa.int64(), "double": pa.float64(), "boolean": pa.bool_()}
ARROW_MEASURES = pa.struct([(name, ARROW_TYPES[kind]) for name, kind in map(str.split, MEASURES.split(","))])


def repeated_window_words(words: list[bytes], width: int = 5) -> int:
    """How many words lie in a window of `width` words that occurs twice or more in the text."""
    if len(words) <= width:
        return 0
    ids: dict[bytes, int] = {}
    codes = np.array([ids.setdefault(w, len(ids)) for w in words], dtype=np.int64)
    count = len(codes) - width + 1
    windows = codes[:count]
    for k in range(1, width):
        # Renumbering keeps pairs (window so far, next word) exact and below 2**63.
        pairs = windows * len(ids) + codes[k : k + count]
        if k < width - 1 and len(ids) ** (k + 2) >= 2**62:
            pairs = np.unique(pairs, return_inverse=True)[1]
        windows = pairs
    order = np.argsort(windows, kind="stable")
    ranked = windows[order]
    same = ranked[1:] == ranked[:-1]
    repeated = np.zeros(count, dtype=bool)
    repeated[order[1:][same]] = True
    repeated[order[:-1][same]] = True
    steps = np.zeros(len(codes) + 1, dtype=np.int64)
    starts = np.flatnonzero(repeated)
    np.add.at(steps, starts, 1)
    np.add.at(steps, starts + width, -1)
    return int(np.count_nonzero(np.cumsum(steps[:-1])))


def in_band(size: int, ratio: float) -> bool:
    low, high = next((low, high) for limit, low, high in RATIO_BANDS if size < limit)
    return low <= ratio <= high


def measure(text: str | None, compressor: zstandard.ZstdCompressor) -> dict:
    """All measures and the verdict for one text; a null text has no words."""
    text = text or ""
    raw = text.encode()
    words = raw.split()
    lines = [line for line in raw.split(b"\n") if line.strip()]
    repeats = repeated_window_words(words)
    base_failed = len(words) < MIN_WORDS or 100 * repeats > MAX_REPEAT_PERCENT * len(words)
    ratio = len(raw) / len(compressor.compress(raw))
    odd = 0
    for at in range(0, len(raw), CHUNK_BYTES):
        chunk = raw[at : at + CHUNK_BYTES]
        if not in_band(len(chunk), len(chunk) / len(compressor.compress(chunk))):
            odd += len(chunk)
    odd_share = odd / len(raw) if raw else 0.0
    return {
        "n_words": len(words),
        "word_chars": len(text) - sum(map(text.count, BLANKS)),
        "n_symbols": sum(map(text.count, SYMBOLS)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": repeats,
        "ratio": ratio,
        "odd_chunk_share": odd_share,
        "base_failed": base_failed,
        "kept": not base_failed and in_band(len(raw), ratio) and odd_share <= MAX_ODD_SHARE,
    }


def quality_of(text: Column) -> Column:
    """The measures and verdict of a text column, as a struct."""

    @F.arrow_udf(MEASURES)
    def compute(texts: pa.Array) -> pa.Array:
        compressor = zstandard.ZstdCompressor(level=3)
        return pa.array([measure(text.as_py(), compressor) for text in texts], type=ARROW_MEASURES)

    return compute(text)


def judge_quality(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add a struct column `quality` with the measures and the verdict `kept` to every row.

    A null or empty text has no words, fails the base rules and is not kept. Repeated rows are
    judged alike. An existing column `quality` is replaced; all others pass through.
    """
    return docs.withColumn("quality", quality_of(F.col(f"`{text}`")))


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of `docs` that pass, with their columns unchanged."""
    return docs.filter(quality_of(F.col("text"))["kept"])


def quality_report(docs: DataFrame) -> DataFrame:
    """One row per document with every measure of its whole text and the verdict."""
    return judge_quality(docs.select("doc_id", "text")).select("doc_id", "quality.*")
