"""Token counts against the tokenizer library itself, on texts made up for the tests."""

from __future__ import annotations

import os
import random

import pytest
from sentencepiece import SentencePieceProcessor

from rxstar.llm import token_counts


@pytest.fixture(scope="module")
def path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_counts_equal_those_of_the_library(spark, path):
    rng = random.Random(4)
    words = ["the", "house", " ", "  ", "\n", "\t", "▁", "<s>", "</s>", "é", "ß", "中文", "☃", "\r", "\0", "x" * 70, "don't", "3.14"]
    texts = ["".join(rng.choice(words) + rng.choice(["", " "]) for _ in range(rng.randint(1, 40))) for _ in range(500)]
    texts += [None, "", " ", "word", "word", " " * 50_000 + "end", "long " * 30_000, "a" * 100_000]
    docs = spark.createDataFrame([(k, t, 0, "clash") for k, t in enumerate(texts)], "doc_id bigint, text string, n_tokens int, over_limit string")
    model = SentencePieceProcessor(model_file=path)
    expected = {k: (len((t or "").encode()), n := len(model.encode(t or "")), n > 4096) for k, t in enumerate(texts)}
    got = {r["doc_id"]: (r["n_bytes"], r["n_tokens"], r["over_limit"]) for r in token_counts.count_tokens(docs.repartition(3), path).collect()}
    assert got == expected


def test_no_texts_and_only_null_texts(spark, path):
    nulls = spark.createDataFrame([(None, None), (1, None)], "doc_id bigint, text string")
    assert token_counts.count_tokens(nulls.limit(0), path).collect() == []
    assert sorted(tuple(r)[1:] for r in token_counts.count_tokens(nulls, path).collect()) == [(0, 0, False)] * 2


def test_a_worker_forgets_but_counts_on(path, monkeypatch):
    monkeypatch.setattr(token_counts, "REMEMBERED", 10)
    frequent = token_counts.frequent_lengths(path)
    lengths = token_counts.Lengths(path, frequent)
    text = " ".join(f"zq{k}" for k in range(200))
    assert lengths.total(text) == len(SentencePieceProcessor(model_file=path).encode(text))
    assert len(lengths) <= len(frequent) + 10
