"""Packing tokenized documents into training sequences of fixed length.

Bounded-space online packing: each partition keeps a fixed number of open sequences. A piece
goes to the one it fills best; when it fits none, the fullest is closed and a new one opened.
What is still open at the end of the partitions is packed again together.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

SEQUENCE_TOKENS = 1024
OPEN_SEQUENCES = 64
END_ID = 0
SPECIAL = {"<|endoftext|>": 50256}
MERGE_TOKENS = 1_000_000
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

PIECE = pa.schema([
    ("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64()), ("doc_tokens", pa.int64()),
    ("sequence_id", pa.int64()), ("offset", pa.int64()), ("ids", pa.binary()), ("open", pa.bool_()),
])
PIECE_DDL = (
    "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, "
    "sequence_id bigint, offset bigint, ids binary, open boolean"
)


@lru_cache(maxsize=1)
def tokenizer(folder: str) -> tiktoken.Encoding:
    """The byte-level BPE vocabulary `byte_bpe_50k`, read once per Python worker from its rank file."""
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte_bpe_50k", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=SPECIAL)


@lru_cache(maxsize=1)
def patient_tokenizer(folder: str) -> Tokenizer:
    """The same vocabulary in a slower library that takes runs of blanks of any length."""
    return Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))


def encode(text: str, folder: str) -> np.ndarray:
    """The token ids of a text; a special token spelled out in it gets its own id."""
    try:
        return tokenizer(folder).encode_to_numpy(text, allowed_special="all")
    except ValueError:  # its pattern matcher gives up on about a million blanks in a row
        return np.array(patient_tokenizer(folder).encode(text, add_special_tokens=False).ids)


class OpenSequences:
    """The open sequences of one partition; closed ones collect in `rows`."""

    def __init__(self, part: int, tokens: int, keep: int):
        self.tokens, self.keep = tokens, keep
        self.next_id = part << 33
        self.open: list[list] = []  # [tokens used, pieces]
        self.rows: list[tuple] = []

    def place(self, piece: tuple) -> None:
        size = piece[2]
        if size == self.tokens:
            self.close([size, [piece]])
            return
        fitting = [s for s in self.open if s[0] + size <= self.tokens]
        if fitting:
            best = max(fitting, key=lambda s: s[0])
        else:
            if len(self.open) == self.keep:
                fullest = max(self.open, key=lambda s: s[0])
                self.open.remove(fullest)
                self.close(fullest)
            best = [0, []]
            self.open.append(best)
        best[0] += size
        best[1].append(piece)
        if best[0] == self.tokens:
            self.open.remove(best)
            self.close(best)

    def close(self, sequence: list, still_open: bool = False) -> None:
        offset = 0
        for piece in sequence[1]:
            self.rows.append((*piece[:5], self.next_id, offset, piece[5], still_open))
            offset += piece[2]
        self.next_id += 1

    def finish(self, still_open: bool) -> None:
        for sequence in self.open:
            self.close(sequence, still_open)
        self.open = []

    def take(self) -> pa.RecordBatch:
        rows, self.rows = self.rows, []
        columns = list(zip(*rows)) if rows else [[] for _ in PIECE]
        return pa.RecordBatch.from_arrays([pa.array(c, type=f.type) for c, f in zip(columns, PIECE)], schema=PIECE)


def pack_documents(docs: DataFrame, tokenizer_folder: str, tokens: int = SEQUENCE_TOKENS, keep_ids: bool = True) -> DataFrame:
    """One row per piece of a document in a sequence.

    A document is its token ids and an end id. Documents longer than a sequence are cut into full
    sequences and a rest. Columns: doc_id, start (the document's ids before the piece), length,
    ids_crc32 (of the ids as unsigned little-endian 32-bit numbers), doc_tokens, sequence_id,
    offset in the sequence, and ids (those bytes; null if `keep_ids` is off). A null or empty text
    is the end id alone. Repeated rows are packed as often as they occur.
    """
    keep = OPEN_SEQUENCES

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        space = OpenSequences(TaskContext.get().partitionId(), tokens, keep)
        pending = 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                ids = np.append(encode(text.as_py() or "", tokenizer_folder), END_ID).astype("<u4")
                for start in range(0, len(ids), tokens):
                    data = ids[start : start + tokens].tobytes()
                    whole = len(data) == 4 * tokens
                    space.place((doc_id.as_py(), start, len(data) // 4, zlib.crc32(data), len(ids), data if keep_ids or not whole else None))
                pending += len(ids)
                if pending > 2_000_000:
                    pending = 0
                    yield trimmed(space.take())
        space.finish(still_open=True)
        yield trimmed(space.take())

    def trimmed(rows: pa.RecordBatch) -> pa.RecordBatch:
        return rows if keep_ids else rows.set_column(7, PIECE.field(7), pa.nulls(len(rows), pa.binary()))

    def merge(key: tuple, rows: pa.Table) -> pa.Table:
        space = OpenSequences((1 << 28) + key[0].as_py(), tokens, rows.num_rows)
        for row in sorted(rows.to_pylist(), key=lambda r: (-r["length"], r["sequence_id"], r["offset"])):
            space.place((row["doc_id"], row["start"], row["length"], row["ids_crc32"], row["doc_tokens"], row["ids"]))
        space.finish(still_open=False)
        return pa.Table.from_batches([space.take()])

    packed = docs.select("doc_id", "text").mapInArrow(pack, PIECE_DDL).checkpoint()
    left = packed.filter("open")
    groups = (left.agg(F.coalesce(F.sum("length"), F.lit(0))).first()[0]) // MERGE_TOKENS + 1
    merged = left.groupBy(F.pmod(F.xxhash64("sequence_id"), F.lit(groups)).alias("part")).applyInArrow(merge, PIECE_DDL)
    result = packed.filter("not open").unionByName(merged).drop("open")
    return result if keep_ids else result.drop("ids")
