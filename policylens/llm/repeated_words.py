"""Removes long runs of words that occur more than once in a corpus, with compressed indexes.

Phrases that can hold repeats are dealt out to shards, and each shard has an FM-index: its
text, sorted by what follows each word, in a wavelet tree. The phrases are streamed
against it. Backward search finds how far the words before a place match some other
place in the shard; intervals of at least the length sought are repeats.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from policylens.llm.fm_index import FMIndex
from policylens.llm.phrases import PART, Hashes, Parser, covered, repeated_runs
from policylens.llm.storage import table

WINDOW_WORDS = 35
TRIGGER_WORDS = 8
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_NAMES = ["doc_id", "n_words", "n_removed", "kept_sha256"]
_RESULT = "doc_id long, n_words long, n_removed long, kept_sha256 string"


def word_numbers(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit number for each word of the texts, and how many words each has.

    Words are what stands between white space, unchanged.
    """
    own = [(text or "").encode() for text in texts]
    data = np.frombuffer(b" ".join(own), np.uint8)
    numbers, begins, begin = [np.empty(0, np.uint64)], [np.empty(0, np.int64)], 0
    while begin < len(data):
        end = begin + PART
        while end < len(data) and not _SPACE[data[end - 1]]:
            end += 1
        part = data[begin:end]
        edges = np.flatnonzero(np.diff(~_SPACE[part], prepend=False, append=False))
        numbers.append(Hashes(part).of(edges[::2], edges[1::2]))
        begins.append(edges[::2] + begin)
        begin = end
    ends = np.cumsum([len(text) + 1 for text in own])
    counts = np.diff(np.searchsorted(np.concatenate(begins), ends), prepend=0)
    return np.concatenate(numbers), counts.astype(np.int64)


def repeats_in(contents: list[np.ndarray], positions: np.ndarray, copies: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of windows that occur more than once among a shard's phrases.

    A phrase counts as often as the corpus holds it. Each is searched from its end; what
    this leaves open is halved until every window is settled.
    """
    lengths = np.array([len(content) for content in contents])
    known, joined = np.unique(np.concatenate(contents), return_inverse=True)
    # 0 stands between phrases, so no match runs from one into the next.
    text = np.zeros(len(joined) + len(contents), np.int64)
    text[np.arange(len(joined)) + np.repeat(np.arange(len(contents)), lengths)] = joined + 1
    index = FMIndex(text, len(known), int(lengths.max()), np.repeat(copies, lengths + 1))

    begin = np.cumsum(lengths + 1) - lengths - 1
    phrase, low, high = np.arange(len(contents)), begin, begin + positions - 1
    middle = high
    found = [(phrase[:0], low[:0], low[:0])]
    while len(phrase):
        starts = index.match_starts(text, middle + WINDOW_WORDS, low)
        hit = starts <= middle
        found.append((phrase[hit], (starts - begin[phrase])[hit], (middle - starts + 1)[hit]))
        # Windows from the middle to a miss hold the string that has no second place.
        phrase = np.concatenate((phrase, phrase))
        low, high = (
            np.concatenate((low, np.where(hit, middle + 1, starts))),
            np.concatenate((np.where(hit, starts, middle) - 1, high)),
        )
        open_ = low <= high
        phrase, low, high = phrase[open_], low[open_], high[open_]
        middle = (low + high) // 2
    return tuple(np.concatenate(column) for column in zip(*found))


def without_repeated_words(documents: DataFrame) -> DataFrame:
    """What removing all repeated windows of ``WINDOW_WORDS`` words leaves of each document.

    Columns: ``doc_id``, ``n_words``, ``n_removed`` and ``kept_sha256`` (of the kept words,
    joined by one space). A word goes if any window that covers it also starts anywhere
    else. Null and blank texts have no words; texts shorter than a window stay whole.
    Repeated rows are documents of their own and repeat each other, so ``doc_id`` should
    be unique. An empty table gives an empty result. Other columns are ignored.
    """
    runs = repeated_runs(documents, Parser(WINDOW_WORDS, TRIGGER_WORDS, word_numbers), repeats_in)

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text, own in zip(batch["doc_id"].to_pylist(), batch["text"], batch["runs"]):
                words = (text.as_py() or "").encode().split()
                gone = covered(len(words), own.as_py(), WINDOW_WORDS)
                kept = hashlib.sha256(b" ".join(compress(words, ~gone))).hexdigest()
                rows.append((doc_id, len(words), np.count_nonzero(gone), kept))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*rows)], _NAMES)

    return documents.select("doc_id", "text").join(runs, "doc_id", "left").mapInArrow(remove, _RESULT)


def document_repeated_words(spark: SparkSession, folder: str) -> DataFrame:
    """Removed and kept words of every document."""
    return without_repeated_words(table(spark, folder, "documents"))
