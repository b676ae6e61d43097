"""Token counts of whole texts without encoding every word again.

Texts are cut into pre-tokens, stretches that no token of the vocabulary crosses. A small table with
the token counts of frequent pre-tokens goes to every worker: those that the vocabulary itself holds
whole, so its size is bounded by the vocabulary. A worker encodes any other pre-token once and
remembers it, so no pre-token is ever shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

LIMIT_TOKENS = 4096
REMEMBERED = 500_000  # pre-tokens a worker remembers before it starts afresh
LONGEST_REMEMBERED = 64  # characters

# The library writes a blank as the mark below. Pre-tokens begin at blanks and line breaks.
BLANK = "▁"
PRE_TOKEN = re.compile(f"[ {BLANK}]+[^ {BLANK}\n]*|\n[^ {BLANK}\n]*")
CROSSING = re.compile(f"(?s)[^{BLANK}]{BLANK}|.\n")


def count_alone(model: SentencePieceProcessor, pre_token: str) -> int:
    """How many tokens a pre-token becomes; the library itself puts a blank before what it encodes."""
    if pre_token[0] == "\n":
        return len(model.encode(pre_token)) - 1
    return len(model.encode(pre_token[1:])) if len(pre_token) > 1 else 1


def frequent_lengths(path: str) -> dict[str, int]:
    """Token counts of the pre-tokens that the vocabulary at `path` holds whole.

    Raises ValueError for a vocabulary whose tokens cross pre-tokens or which alters texts in other
    ways than marking blanks, as pre-tokens can't be counted alone there.
    """
    model = SentencePieceProcessor(model_file=path)
    pieces = [model.id_to_piece(k) for k in range(model.vocab_size())]
    altered = "".join(model.encode("ﬁ  x ", out_type=str)) != f"{BLANK}ﬁ{BLANK * 2}x{BLANK}"
    if altered or BLANK not in pieces or any(CROSSING.search(piece) for piece in pieces):
        raise ValueError(f"{path}: the tokens of this vocabulary don't keep to pre-tokens")
    whole = (" " + piece[1:] for piece in pieces if piece[0] == BLANK and BLANK not in piece[1:])
    return {pre_token: count_alone(model, pre_token) for pre_token in whole}


class Lengths(dict):
    """Token counts by pre-token: the frequent ones, and those this worker has met since."""

    def __init__(self, path: str, frequent: dict[str, int]):
        super().__init__(frequent)
        self.frequent, self.model = frequent, SentencePieceProcessor(model_file=path)

    def __missing__(self, pre_token: str) -> int:
        count = count_alone(self.model, pre_token)
        if len(pre_token) <= LONGEST_REMEMBERED:
            if len(self) >= REMEMBERED + len(self.frequent):
                self.clear()
                self.update(self.frequent)
            self[pre_token] = count
        return count

    def total(self, text: str | None) -> int:
        return sum(map(self.__getitem__, PRE_TOKEN.findall(" " + text))) if text else 0


# One for each vocabulary; it lives as long as the Python worker, over many tasks.
WORKER_LENGTHS: dict[str, Lengths] = {}


def worker_lengths(path: str, frequent: Broadcast) -> Lengths:
    if path not in WORKER_LENGTHS:
        WORKER_LENGTHS[path] = Lengths(path, frequent.value)
    return WORKER_LENGTHS[path]


def count_tokens(docs: DataFrame, path: str) -> DataFrame:
    """Per row of `docs`: doc_id, n_bytes, n_tokens and whether it has over 4096 tokens.

    `path` is a sentencepiece model that exists on every machine. Counts are those of the whole text,
    without begin and end tokens. A null text counts as an empty one, and every repeated row is kept.
    """
    frequent = docs.sparkSession.sparkContext.broadcast(frequent_lengths(path))

    @F.pandas_udf("bigint")
    def tokens(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        lengths = worker_lengths(path, frequent)
        for batch in texts:
            yield batch.map(lengths.total).astype("int64")

    counted = docs.select("doc_id", F.octet_length(F.coalesce("text", F.lit(""))).cast("bigint").alias("n_bytes"), tokens("text").alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > LIMIT_TOKENS)
