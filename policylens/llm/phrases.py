"""Prefix-free parsing: cuts texts into phrases so that long repeats can be found shard by shard.

Triggers of a rolling hash cut every text: of all short strings inside a window of the
length sought, the one with the smallest hash is the window's trigger, and positions
with the same trigger make a phrase together with what their windows reach. Equal
windows have equal triggers wherever they occur. So a window can only repeat among the
phrases of its trigger, and a highly repetitive corpus has few distinct ones: the
dictionary. How often the parse holds a phrase goes along as a number.

Distinct phrases are dealt out by their triggers to shards of a bounded size. Each shard
is searched on its own, and what it finds holds for every place where the parse has
the phrase.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from policylens.config import ship_package
from policylens.llm.joins import join_facts
from policylens.llm.shingles import mixed
from policylens.llm.storage import stored

# Texts are hashed in parts of this many positions, so a very long one takes little more memory.
PART = 1 << 16
SHARD_SYMBOLS = 1 << 20
# A trigger with more distinct phrases has its windows counted one by one instead.
MOST_PHRASES = 10_000
_BASE = 0x9E3779B97F4A7C15
_BYTES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_NAMES = ["start", "positions", "trigger", "phrase"]

Batches = Iterator[pa.RecordBatch]
#: (contents, positions, copies) of a shard's phrases -> (phrase number, first position, positions) of repeats.
Search = Callable[[list[np.ndarray], np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]


class Parser(NamedTuple):
    """What to look for: strings of ``length`` symbols, cut by triggers of ``trigger`` symbols."""

    length: int
    trigger: int
    #: Texts as one array of symbols, bytes or evenly spread 64-bit numbers, and how many each has.
    symbols: Callable[[list[str | None]], tuple[np.ndarray, np.ndarray]]


def _powers(base: int, count: int) -> np.ndarray:
    steps = np.full(count, np.uint64(base))
    steps[:1] = 1
    return np.cumprod(steps, dtype=np.uint64)


def _tables(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hashes' base and of its inverse, modulo 2**64."""
    return _powers(_BASE, count), _powers(pow(_BASE, -1, 2**64), count)


_READY = _tables(PART + 1024)


class Hashes:
    """Hashes of any substring of an array of symbols."""

    def __init__(self, symbols: np.ndarray):
        numbers = _BYTES[symbols] if symbols.dtype == np.uint8 else symbols
        powers, self._inverse = _READY if len(numbers) < len(_READY[0]) else _tables(len(numbers) + 1)
        self._sums = np.concatenate(([np.uint64(0)], np.cumsum(numbers * powers[: len(numbers)], dtype=np.uint64)))

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self._sums[ends] - self._sums[starts]) * self._inverse[starts])

    def all(self, length: int) -> np.ndarray:
        """Of the strings of this length at every start; plainer numbers than ``of`` gives, for speed."""
        sums = self._sums[length:] - self._sums[:-length]
        sums *= self._inverse[: len(sums)]
        return sums


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest value of each window, from those of windows half as wide."""
    count, known = len(values) - width + 1, 1
    while 2 * known <= width:
        values = np.minimum(values[:-known], values[known:])
        known *= 2
    return np.minimum(values[:count], values[width - known :])


def groups(texts: list[str | None]) -> Iterator[slice]:
    """Neighbouring texts that are short enough to be read at once; a long one stands alone."""
    begin = size = 0
    for at, text in enumerate(texts):
        if at > begin and size + len(text or "") > PART:
            yield slice(begin, at)
            begin, size = at, 0
        size += len(text or "")
    if texts:
        yield slice(begin, len(texts))


def cut(symbols: np.ndarray, lengths: np.ndarray, parser: Parser) -> Iterator[tuple[np.ndarray, ...]]:
    """(start, positions, trigger, phrase) arrays of texts that follow each other in ``symbols``."""
    length = parser.length
    ends = np.cumsum(lengths)
    leaving = np.zeros(len(symbols) + 1, np.int32)
    np.add.at(leaving, np.maximum(ends - length + 1, ends - lengths), 1)
    np.add.at(leaving, ends, -1)
    inside = np.cumsum(leaving) == 0  # windows that don't reach into the next text
    for begin in range(0, len(symbols) - length + 1, PART):
        hashes = Hashes(symbols[begin : begin + PART + length - 1])
        grams = hashes.all(parser.trigger)
        # Ties go to the first, which depends on the window's content alone.
        ranked = grams & np.uint64(0xFFFFFFFF << 32) | np.arange(len(grams), dtype=np.uint64)
        trigger = window_minima(ranked, length - parser.trigger + 1).astype(np.uint32).view(np.int32)
        own = inside[begin : begin + len(trigger)]
        starts = np.flatnonzero(np.concatenate(([True], (trigger[1:] != trigger[:-1]) | (own[1:] != own[:-1]))))
        positions = np.diff(starts, append=len(trigger))
        starts, positions = starts[own[starts]], positions[own[starts]]
        at = trigger[starts]
        shape = ((at - starts) * length + positions).astype(np.uint64)
        phrase = mixed(hashes.of(starts, starts + positions + length - 1) ^ mixed(shape))
        yield starts + begin, positions, grams[at].view(np.int64), phrase.view(np.int64)


def parsed(texts: DataFrame, parser: Parser) -> DataFrame:
    """All phrases of all texts (``doc_id``, ``text``)."""

    def parse(batches: Batches) -> Batches:
        for batch in batches:
            ids, own = batch["doc_id"].to_numpy(), batch["text"].to_pylist()
            for group in groups(own):
                symbols, lengths = parser.symbols(own[group])
                begins = np.cumsum(lengths) - lengths
                for start, *rest in cut(symbols, lengths, parser):
                    text = np.searchsorted(begins, start, "right") - 1
                    columns = [ids[group][text], start - begins[text], *rest]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["doc_id", *_NAMES])

    return texts.mapInArrow(parse, "doc_id long, start long, positions long, trigger long, phrase long")


def _contents(texts: DataFrame, dictionary: DataFrame, parser: Parser) -> DataFrame:
    """The dictionary with the symbols of its phrases, read where each occurs first."""

    names = ["positions", "trigger", "phrase", "copies", "crowded"]

    def read(batches: Batches) -> Batches:
        for batch in batches:
            rows = []
            for text, entries in zip(batch["text"], batch["entries"].to_pylist()):
                symbols, _ = parser.symbols([text.as_py()])
                for own in entries:
                    content = symbols[own["start"] : own["start"] + own["positions"] + parser.length - 1]
                    rows.append((*[own[name] for name in names], content.tobytes()))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*rows)], [*names, "content"])

    entry = F.struct("first.start", *names)
    by_text = dictionary.groupBy("first.doc_id").agg(F.collect_list(entry).alias("entries"))
    return texts.join(by_text, "doc_id").mapInArrow(
        read, "positions long, trigger long, phrase long, copies long, crowded boolean, content binary"
    )


def _windows(shard: pa.Table, dtype: np.dtype, length: int) -> pa.Table:
    """The hash of every window of the phrases, each as a run of one position."""
    hashes = [Hashes(np.frombuffer(content.as_py(), dtype)).all(length) for content in shard["content"]]
    counts = [len(own) for own in hashes]
    own = shard.select(["trigger", "phrase", "copies"]).take(pa.array(np.repeat(np.arange(len(counts)), counts)))
    own = own.append_column("first", pa.array(np.concatenate([np.arange(count) for count in counts])))
    own = own.append_column("positions", pa.array(np.ones(len(own), np.int64)))
    return own.append_column("window", pa.array(np.concatenate(hashes).view(np.int64)))


def _repeated_windows(windows: DataFrame) -> DataFrame:
    """Those that the corpus holds more than once, by their hashes."""
    again = windows.groupBy("window").agg(F.sum("copies").alias("times"), F.count("*").alias("copies"))
    again = stored(again.filter("times > 1").drop("times"), "repeated-windows")
    found = join_facts(windows.withColumnRenamed("copies", "times"), again, ["window"], ["phrase", "first"])
    return found.select("trigger", "phrase", F.col("times").alias("copies"), "first", "positions")


def repeated_runs(documents: DataFrame, parser: Parser, search: Search) -> DataFrame:
    """``doc_id`` and ``runs`` (``start``, ``positions``): where strings start that also start elsewhere."""
    ship_package(documents.sparkSession)
    texts = documents.select("doc_id", "text").filter(F.octet_length("text") >= parser.length)
    parse = parsed(texts, parser)
    shared = parse.groupBy("trigger").agg(F.count("*").alias("copies")).filter("copies > 1")
    parse = stored(join_facts(parse, stored(shared, "shared-triggers"), ["trigger"], ["doc_id", "start"]), "phrases")

    first = F.min(F.struct("doc_id", "start")).alias("first")
    dictionary = stored(
        parse.groupBy("trigger", "phrase", "positions").agg(F.count("*").alias("copies"), first), "phrase-dictionary"
    )
    dtype = parser.symbols([])[0].dtype
    size = dictionary.agg(F.sum(F.col("positions") + parser.length - 1)).first()[0] or 0
    shards = max(1, math.ceil(size / SHARD_SYMBOLS))

    def search_shard(shard: pa.Table) -> pa.Table:
        if shard["crowded"][0].as_py():
            return _windows(shard, dtype, parser.length)
        contents = [np.frombuffer(content.as_py(), dtype) for content in shard["content"]]
        phrase, start, positions = search(contents, shard["positions"].to_numpy(), shard["copies"].to_numpy())
        own = shard.select(["trigger", "phrase", "copies"]).take(pa.array(phrase))
        own = own.append_column("first", pa.array(start)).append_column("positions", pa.array(positions))
        return own.append_column("window", pa.nulls(len(own), pa.int64()))

    crowded = dictionary.groupBy("trigger").agg(F.count("*").alias("copies")).filter(F.col("copies") > MOST_PHRASES)
    crowded = stored(crowded, "crowded-triggers")
    apart = not crowded.isEmpty()
    marked = dictionary.withColumn("crowded", F.lit(False))
    if apart:
        rest = join_facts(dictionary, crowded, ["trigger"], ["phrase"]).withColumn("crowded", F.lit(True))
        marked = marked.join(crowded, "trigger", "left_anti").unionByName(rest)
    # Phrases of a crowded trigger go to any shard, as their windows are compared afterwards.
    dealt_by = F.when(F.col("crowded"), F.xxhash64("phrase")).otherwise(F.xxhash64("trigger"))
    # The texts are by far the most to shuffle, so both kinds of phrases are read from them at once.
    found = (
        _contents(texts, marked, parser)
        .groupBy("crowded", F.pmod(dealt_by, F.lit(shards)).alias("shard"))
        .applyInArrow(
            search_shard, "trigger long, phrase long, copies long, first long, positions long, window long"
        )
    )
    if apart:
        found = stored(found, "phrase-runs")
        calm = found.filter("window is null").drop("window")
        found = calm.unionByName(_repeated_windows(found.filter("window is not null")))
    own = F.collect_list(F.struct("first", "positions")).alias("own")
    found = stored(found.groupBy("trigger", "phrase", "copies").agg(own), "repeated-phrases")
    places = join_facts(parse.drop("positions"), found, ["trigger", "phrase"], ["doc_id", "start"])
    places = places.select("doc_id", "start", F.explode("own").alias("own"))
    run = F.struct((F.col("start") + F.col("own.first")).alias("start"), F.col("own.positions").alias("positions"))
    return places.groupBy("doc_id").agg(F.collect_list(run).alias("runs"))


def marked_runs(marked: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(list number, first, count) of the runs of marks in lists that follow each other."""
    begins = np.cumsum(lengths) - lengths
    new = np.zeros(len(marked) + 1, bool)
    new[begins] = True
    before = np.concatenate(([False], marked))
    starts = np.flatnonzero(marked & (new[:-1] | ~before[:-1]))
    ends = np.flatnonzero(before & (new | ~np.concatenate((marked, [False]))))
    number = np.searchsorted(begins, starts, "right") - 1
    return number, starts - begins[number], ends - starts


def covered(size: int, runs: list | None, length: int) -> np.ndarray:
    """Which of ``size`` symbols a string of ``length`` covers that starts in one of the runs."""
    change = np.zeros(size + 1, np.int64)
    for run in () if runs is None else runs:
        change[run["start"]] += 1
        change[run["start"] + run["positions"] + length - 1] -= 1
    return np.cumsum(change)[:-1] > 0
