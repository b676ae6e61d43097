"""Whole reports of the training-data operators against short plain versions of the same rules.

All texts and conversations here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from rxstar.llm import chat, language_id, mixing, quality_rules


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def plain_targets(sizes):
    names = sorted(name for name in sizes if name is not None) + [None] * (None in sizes)
    weights = {name: (5, 2, 1)[k % 3] for k, name in enumerate(names)}
    targets, open_sources = {}, set(names)
    while True:
        share = (sum(sizes.values()) - sum(targets.values())) / sum(weights[name] for name in open_sources)
        full = {name for name in open_sources if share * weights[name] > 3 * sizes[name]}
        if not full:
            return targets | {name: share * weights[name] for name in open_sources}
        targets |= {name: 3 * sizes[name] for name in full}
        open_sources -= full


@pytest.mark.parametrize("sizes", [{"a": 30, "B": 500, None: 40, "c": 900}, {"x": 10, "y": 10}, {"\U0001F600": 7, "\uFFFD": 90, "": 400, "z": 0}])
def test_source_targets(spark, sizes):
    rows = [(100 * k + j, "w " * (size // 2 if j else size - size // 2), source) for k, (source, size) in enumerate(sizes.items()) for j in (0, 1)]
    source_of = {doc_id: source for doc_id, _, source in rows}
    report = mixing.mix_report(spark.createDataFrame(rows, "doc_id bigint, text string, source string")).collect()
    targets, taken = plain_targets(sizes), Counter()
    assert len(report) == len(rows)
    for r in report:
        source = source_of[r["doc_id"]]
        taken[source] += r["taken"]
        assert r["source_size"] == sizes[source] and r["target"] == pytest.approx(targets[source])
    assert all(abs(taken[source] - target) <= 1 for source, target in targets.items())


def plain_measures(text):
    text = text or ""
    words = words_of(text)
    lines = [line for line in text.split("\n") if words_of(line)]
    windows = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
    often = Counter(windows)
    repeated = len({k + j for k, window in enumerate(windows) if often[window] > 1 for j in range(5)})
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), repeated,
            len(words) < 10 or 100 * repeated > 20 * len(words))


def test_quality_measures(spark):
    rng = random.Random(6)
    texts = [None, "", " \n\t\n", "a b   c\x1c d", "one two\none two\n\none two\r\n \none two"]
    texts += ["".join(rng.choice(["ab ", "c\n", "ü# ", "\U0001F600|", "d\x0b", "<e> "]) for _ in range(rng.randrange(300))) for _ in range(60)]
    texts += [" ".join(str(rng.randrange(60)) for _ in range(400)) + " " + " ".join("abcdefgh") * copies for copies in range(4)]
    report = quality_rules.quality_report(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).collect()
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    assert {r["doc_id"]: tuple(r[c] for c in columns) for r in report} == dict(enumerate(map(plain_measures, texts)))
    assert not any(r["kept"] and r["base_failed"] for r in report)


def plain_ranking(texts):
    counts = Counter()
    for text in texts:
        letters = re.sub(" +", " ", " " + "".join(c if c.isalpha() else " " for c in text.lower()) + " ")
        counts.update(letters[k : k + n] for n in (1, 2, 3) for k in range(len(letters) - n + 1))
    del counts[" "]
    return sorted(counts, key=lambda gram: (-counts[gram], len(gram), gram))[:400]


def test_languages_by_out_of_place_distance(spark):
    rng = random.Random(7)
    letters = {"de": "eeennirstähu", "en": "eettaoinshr", "el": "αοιετσνηυ"}
    rows = [(k, "".join(rng.choice(letters[lang] + "  ,7") for _ in range(rng.randrange(5, 200))), lang) for k in range(90) for lang in [rng.choice([*letters])]]
    rows += [(90, None, "en"), (91, "12 ;", "de"), (92, "ΑΟΙ", None), (None, "this is ten", "en")]
    held_out = {k: k is not None and zlib.crc32(str(k).encode()) % 4 == 2 for k, _, _ in rows}
    profiles = {lang: plain_ranking(t for k, t, known in rows if known == lang and t is not None and not held_out[k]) for lang in sorted(letters)}
    expected = {}
    for doc_id, text, _ in rows:
        grams = plain_ranking([text or ""])
        apart = {lang: sum(abs(profile.index(g) - k) if g in profile else 400 for k, g in enumerate(grams)) for lang, profile in profiles.items()}
        best = min(apart, key=apart.get)
        expected[doc_id] = (held_out[doc_id], best, pytest.approx(1 - apart[best] / (400 * len(grams)))) if re.search(r"[^\W\d_]", text or "") else (held_out[doc_id], "und", 0)
    report = language_id.language_report(spark.createDataFrame(rows, "doc_id bigint, text string, lang string")).collect()
    assert {r["doc_id"]: (r["held_out"], r["lang_pred"], r["score"]) for r in report} == expected


def test_ngrams_of_all_lengths_are_counted_from_trigrams():
    rng = random.Random(8)
    texts = ["", " ", "7;", "a", "ab", "no", "no"] + ["".join(rng.choices("aaab  \t1İΣß\0日\U0001D400", k=rng.randrange(150))) for _ in range(60)]
    read = lambda code: "".join(chr(code >> shift & 0x1FFFFF) for shift in (42, 21, 0) if code >> shift)
    assert [[*map(read, language_id.ranked_ngrams(text).tolist())] for text in texts] == [plain_ranking([text]) for text in texts]
    codes, counts = language_id.ngram_counts(np.concatenate([language_id.trigram_codes(language_id.letters_only(text)) for text in texts]))
    assert codes.tolist() == sorted(set(codes.tolist()))
    assert [read(codes[k]) for k in np.argsort(-counts, kind="stable")[:400]] == plain_ranking(texts)


def test_each_row_of_a_repeated_id_gets_the_language_of_its_own_text(spark):
    rows = [(1, "der die das", "de"), (1, "der die das", "de"), (1, "the cat", "en"), (None, "the cat", "en"), (None, None, None), (1, "", "en")]
    report = language_id.language_report(spark.createDataFrame(rows, "doc_id bigint, text string, lang string")).collect()
    assert Counter((r["doc_id"], r["lang_pred"]) for r in report) == {(1, "de"): 2, (1, "en"): 1, (None, "en"): 1, (None, "und"): 1, (1, "und"): 1}


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_formatted_conversations(spark):
    rng = random.Random(9)
    parts = ["\\", "#", "##", "### user\n", "</", "</turn>\n", "/", "ok ", "é\U0001F600", "\n", "$1"]
    chats = {k: [(rng.choice(["user", "assistant", "system", "a b/ü"]), "".join(rng.choices(parts, k=rng.randrange(9)))) for _ in range(1 + k % 7)] for k in range(40)}
    chats[99] = [(["user", "assistant"][k % 2], f"{k}") for k in range(3000)]
    events = [(conv, at, at, "start", role, text) for conv, turns in chats.items() for at, (role, text) in enumerate(turns)]
    rng.shuffle(events)
    frame = spark.createDataFrame(events, "conv_id bigint, message bigint, seq bigint, kind string, role string, text string")
    report = {r["conv_id"]: tuple(r)[1:5] for r in chat.chat_report(frame).collect()}
    learned = {conv: "".join(text for role, text in turns if role == "assistant") for conv, turns in chats.items()}
    assert report == {
        conv: (len(turns), sha256("".join(f"{role}\n{text}\n" for role, text in turns)), len(learned[conv]), sha256(learned[conv]))
        for conv, turns in chats.items()
    }
    assert chat.chat_report(frame.limit(0)).count() == 0
