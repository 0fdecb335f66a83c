"""Removal of long repeats, and the indexes it uses, against brute force."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest

from policylens.llm import phrases, repeated_words, repeats
from policylens.llm.fm_index import FMIndex, WaveletTree
from policylens.llm.suffixes import sorted_suffixes

SCHEMA = "doc_id long, text string, copies long, trigger string"


def documents(spark, texts):
    """Texts with columns named like those that the operators use inside."""
    return spark.createDataFrame([(i, t, 7, "x") for i, t in enumerate(texts)], SCHEMA)


def word_texts() -> list[str | None]:
    rng = random.Random(3)
    space = [" ", "  ", "\n", "\t", "\x0b", "\r\n"]

    def prose(count):
        return [rng.choice("ab cd é 漢字 \xa0x The the , efg".split(" ")) + str(rng.randint(0, 99)) for _ in range(count)]

    shared = [prose(90) for _ in range(4)]
    texts: list[str | None] = [None, "", " \n", "one two", "a " * 80, " ".join(shared[0]), "\n".join(shared[0]) + " "]
    for _ in range(40):
        words = []
        for _ in range(rng.randint(1, 4)):
            begin = rng.randint(0, 50)
            words += prose(rng.randint(0, 9)) + rng.choice(shared)[begin : begin + rng.randint(30, 45)]
        texts.append("".join(word + rng.choice(space) for word in words))
    texts.append(" ".join(prose(3000) + shared[1][:40] + ["long" * 9000]))
    return texts


def brute_words(texts: list[str | None]) -> list[tuple[int, int, str]]:
    size = repeated_words.WINDOW_WORDS
    own = [re.findall("[^\x20\x09-\x0d]+", text or "") for text in texts]
    seen = Counter(tuple(words[i : i + size]) for words in own for i in range(len(words) - size + 1))
    rows = []
    for words in own:
        gone = np.zeros(len(words), bool)
        for i in range(len(words) - size + 1):
            if seen[tuple(words[i : i + size])] > 1:
                gone[i : i + size] = True
        kept = " ".join(word for word, out in zip(words, gone) if not out)
        rows.append((len(words), int(gone.sum()), hashlib.sha256(kept.encode()).hexdigest()))
    return rows


@pytest.mark.parametrize("most_phrases", [phrases.MOST_PHRASES, 2])
def test_repeated_words_are_removed_exactly(spark, monkeypatch, most_phrases):
    monkeypatch.setattr(phrases, "MOST_PHRASES", most_phrases)
    monkeypatch.setattr(phrases, "SHARD_SYMBOLS", 2000)
    texts = word_texts()
    found = repeated_words.without_repeated_words(documents(spark, texts)).orderBy("doc_id").collect()
    assert [tuple(row)[1:] for row in found] == brute_words(texts)


def test_texts_are_read_once_for_all_phrases(spark, monkeypatch):
    monkeypatch.setattr(phrases, "MOST_PHRASES", 2)
    calls, read = [], phrases._contents
    monkeypatch.setattr(phrases, "_contents", lambda *given: calls.append(1) or read(*given))
    repeated_words.without_repeated_words(documents(spark, word_texts()))
    assert len(calls) == 1


def test_no_documents_have_no_repeats(spark):
    assert repeated_words.without_repeated_words(documents(spark, ["x"]).limit(0)).collect() == []


def test_texts_read_in_parts_have_the_same_words(monkeypatch):
    texts = word_texts()
    whole, counts = repeated_words.word_numbers(texts)
    monkeypatch.setattr(repeated_words, "PART", 50)
    parts, same = repeated_words.word_numbers(texts)
    assert (whole == parts).all() and (counts == same).all()
    assert counts.tolist() == [len((text or "").encode().split()) for text in texts]


@pytest.mark.parametrize("depth", [1, 2, 3, 7, 20, 400])
@pytest.mark.parametrize("dtype", [np.uint8, np.int64])
def test_suffix_order_matches_plain_sorting(dtype, depth):
    text = np.random.default_rng(depth).integers(0, 3, 400).astype(dtype)
    starts = np.arange(0, 400, 3)
    order, different = sorted_suffixes(text, depth, starts)
    own = [text[i : i + depth].tolist() for i in order]
    assert sorted(order.tolist()) == starts.tolist() and own == sorted(own)
    assert different.tolist() == [i == 0 or own[i] != own[i - 1] for i in range(len(own))]


def test_symbols_are_counted_in_every_prefix():
    symbols = np.random.default_rng(1).integers(0, 9, 300)
    tree = WaveletTree(symbols, 4)
    ends = np.arange(301)
    for symbol in range(9):
        same = np.full(301, symbol)
        counted = tree.places(same, ends) - tree.places(same, np.zeros(301, np.int64))
        assert counted.tolist() == [0, *np.cumsum(symbols == symbol).tolist()]


def test_longest_earlier_matches_match_brute_force():
    rng = np.random.default_rng(2)
    text = np.concatenate([rng.integers(1, 4, 120), [0]])
    index = FMIndex(text, 3, 120, np.ones(len(text), np.int64))
    ends = np.arange(1, 121)
    starts = index.match_starts(text, ends, np.zeros(120, np.int64))
    for start, end in zip(starts, ends):
        own = [text[at : at + end - start].tolist() for at in range(120)]
        assert start == end or own.count(text[start:end].tolist()) >= 2
        if start:
            longer = [text[at : at + end - start + 1].tolist() for at in range(120)]
            assert longer.count(text[start - 1 : end].tolist()) < 2


def brute_repeats(texts: list[str | None]) -> list[tuple[int, int, int, str]]:
    data = [(t or "").encode() for t in texts]
    size = repeats.LENGTH
    seen = Counter(b[p : p + size] for b in data for p in range(len(b) - size + 1))
    out = []
    for b in data:
        gone = np.zeros(len(b), bool)
        for p in range(len(b) - size + 1):
            if seen[b[p : p + size]] > 1:
                gone[p : p + size] = True
        spans = np.count_nonzero(np.diff(gone.astype(int), prepend=0) == 1)
        kept = bytes(np.frombuffer(b, np.uint8)[~gone])
        out.append((len(b), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest()))
    return out


@pytest.mark.parametrize("most_phrases", [phrases.MOST_PHRASES, 2])
def test_repeated_strings_are_removed_exactly(spark, monkeypatch, most_phrases):
    monkeypatch.setattr(phrases, "MOST_PHRASES", most_phrases)
    monkeypatch.setattr(phrases, "SHARD_SYMBOLS", 10_000)
    rng = random.Random(3)

    def prose(rng, words):
        return ["".join(rng.choice("bdfgklmnprstaeiou") for _ in range(rng.randint(2, 8))) for _ in range(words)]

    shared = [" ".join(prose(rng, 60)) for _ in range(4)]
    texts = [None, "", "short", "a" * 500, "é" * 150, shared[0], shared[0], "ab" * 200]
    for _ in range(25):
        parts = []
        for _ in range(rng.randint(1, 4)):
            part = rng.choice(shared)
            begin = rng.randint(0, 150)
            parts += [" ".join(prose(rng, 8)), part[begin : begin + rng.randint(190, 320)]]
        texts.append("".join(parts))
    rows = repeats.without_repeats(documents(spark, texts)).orderBy("doc_id").collect()
    assert [tuple(r)[1:] for r in rows] == brute_repeats(texts)
