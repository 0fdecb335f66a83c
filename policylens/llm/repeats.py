"""Removes long byte strings that occur more than once in a corpus, by prefix-free parsing.

A rolling hash cuts the texts into phrases that overlap by one byte less than the length
sought, so every string of that length lies inside a phrase. The corpus is therefore in
order once the dictionary of distinct phrases is: a suffix array of the dictionary brings
equal strings together, and the parse says how often the corpus holds each phrase. A
highly repetitive corpus has a small dictionary.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from policylens.llm.phrases import Parser, covered, marked_runs, repeated_runs
from policylens.llm.storage import table
from policylens.llm.suffixes import sorted_suffixes

LENGTH = 200
TRIGGER_LENGTH = 50
_NAMES = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"]
_RESULT = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"


def text_bytes(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The texts' UTF-8 bytes in one array, and how many each has."""
    own = [(text or "").encode() for text in texts]
    return np.frombuffer(b"".join(own), np.uint8), np.array([len(text) for text in own], np.int64)


def repeats_in(contents: list[np.ndarray], positions: np.ndarray, copies: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of positions in a dictionary of phrases whose strings the corpus holds more than once."""
    begins = np.cumsum([0, *map(len, contents[:-1])])
    first = np.cumsum(positions) - positions
    starts = np.arange(positions.sum()) + np.repeat(begins - first, positions)
    order, different = sorted_suffixes(np.concatenate(contents), LENGTH, starts)
    same = np.cumsum(different) - 1
    place = np.searchsorted(starts, order)
    times = np.bincount(same, np.repeat(copies, positions)[place])
    again = np.zeros(len(starts), bool)
    again[place] = times[same] > 1
    return marked_runs(again, positions)


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for doc_id, text, runs in zip(batch["doc_id"].to_pylist(), batch["text"], batch["runs"]):
            data, _ = text_bytes([text.as_py()])
            gone = covered(len(data), runs.as_py(), LENGTH)
            spans = np.count_nonzero(gone & ~np.concatenate(([False], gone[:-1])))
            kept = hashlib.sha256(data[~gone].tobytes()).hexdigest()
            rows.append((doc_id, len(data), np.count_nonzero(gone), spans, kept))
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*rows)], _NAMES)


def without_repeats(documents: DataFrame) -> DataFrame:
    """What removing all repeated strings leaves of each document.

    A byte goes if any string of ``LENGTH`` bytes that covers it also starts anywhere
    else. ``n_spans`` counts the removed runs. Null texts are empty; shorter texts stay.
    Repeated rows are documents of their own and repeat each other, so ``doc_id`` should
    be unique. An empty table gives an empty result. Other columns are ignored.
    """
    runs = repeated_runs(documents, Parser(LENGTH, TRIGGER_LENGTH, text_bytes), repeats_in)
    return documents.select("doc_id", "text").join(runs, "doc_id", "left").mapInArrow(_remove, _RESULT)


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Removed and kept bytes of every document."""
    return without_repeats(table(spark, folder, "documents"))
