"""Compresses embeddings to one byte per part, with exact nearest codebook entries.

Vectors are cut into parts, and each part position has a codebook of up to 64 entries.
The entries' coordinates are kept sorted in every dimension, and each place in that
order has a mask of the entries before it. A first entry near a part gives a
radius; the range that it selects in a dimension is the difference of two masks, and
the intersection over all dimensions holds every entry that can be as near. Only those
are measured.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from policylens.config import ship_package
from policylens.llm.joins import join_facts
from policylens.llm.storage import stored, table
from policylens.llm.vectors import as_doubles, grid_cells, lists, longest, matrix

CELLS_PER_UNIT = 256
PARTS = 16
ENTRIES = 64
ROUNDS = 2

Batches = Iterator[pa.RecordBatch]


class Codebook:
    """Up to 64 entries (rows of whole numbers) for one part of the vectors."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        self._order = np.argsort(entries, axis=0, kind="stable")
        self._sorted = np.take_along_axis(entries, self._order, axis=0)
        bits = np.uint64(1) << self._order.astype(np.uint64)
        self._before = np.bitwise_or.accumulate(np.vstack([np.zeros_like(bits[:1]), bits]), axis=0)

    def _distances(self, parts: np.ndarray, entries: np.ndarray | int) -> np.ndarray:
        far = parts - self.entries[entries]
        return (far * far).sum(axis=1)

    def within(self, parts: np.ndarray, radius: np.ndarray) -> np.ndarray:
        """Masks of the entries at most ``radius`` away in every dimension."""
        found = np.full(len(parts), np.uint64((1 << len(self.entries)) - 1))
        for dim, (order, before) in enumerate(zip(self._sorted.T, self._before.T)):
            low = np.searchsorted(order, parts[:, dim] - radius, "left")
            high = np.searchsorted(order, parts[:, dim] + radius, "right")
            found &= before[high] ^ before[low]
        return found

    def nearest(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each part's nearest entry, the first of equally near ones, and its squared distance."""
        bound = self._distances(parts, 0)
        for dim, order in enumerate(self._sorted.T):
            beside = np.minimum(np.searchsorted(order, parts[:, dim]), len(order) - 1)
            bound = np.minimum(bound, self._distances(parts, self._order[beside, dim]))
        candidates = self.within(parts, np.sqrt(bound).astype(np.int64) + 1)
        best = np.full(len(parts), np.iinfo(np.int64).max)
        codes = np.zeros(len(parts), np.int64)
        for entry in range(len(self.entries)):
            rows = np.flatnonzero(candidates >> np.uint64(entry) & np.uint64(1))
            distance = self._distances(parts[rows], entry)
            nearer = distance < best[rows]
            best[rows[nearer]] = distance[nearer]
            codes[rows[nearer]] = entry
        return codes, best


def _split(cells: np.ndarray) -> Iterator[np.ndarray]:
    width = cells.shape[1] // PARTS
    return (cells[:, part * width : (part + 1) * width] for part in range(PARTS))


def _updated(rows: DataFrame, codebooks: list[np.ndarray]) -> list[np.ndarray]:
    """Each entry moved to the floor of the mean of its parts; unused ones stay."""
    width = codebooks[0].shape[1]

    def assign(batches: Batches) -> Batches:
        books = [Codebook(entries) for entries in codebooks]
        sums = np.zeros((PARTS, ENTRIES, width + 1), np.int64)
        for batch in batches:
            for part, (book, own) in enumerate(zip(books, _split(matrix(batch["x"])))):
                codes, _ = book.nearest(own)
                np.add.at(sums[part], codes, np.hstack([own, np.ones((len(own), 1), np.int64)]))
        part, entry = np.nonzero(sums[:, :, -1])
        yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(entry), lists(sums[part, entry])], ["part", "entry", "sums"])

    found = (
        rows.mapInArrow(assign, "part long, entry long, sums array<bigint>")
        .groupBy("part", "entry")
        .agg(F.array(*[F.sum(F.get("sums", F.lit(i))) for i in range(width + 1)]).alias("sums"))
    )
    moved = [entries.copy() for entries in codebooks]
    for row in found.collect():
        *totals, count = row.sums
        moved[row.part][row.entry] = [total // count for total in totals]
    return moved


def compress(vectors: DataFrame, key: str, vector: str, label: str) -> DataFrame:
    """Codes of all vectors: ``key``, ``code``, ``error``, ``label_error``, ``codebooks_sha256``.

    ``code`` has two hex digits per part. ``error`` is the squared distance, in grid
    cells, between a vector and what its code stands for; ``label_error`` adds it up over
    all rows with the same label, nulls being one label. The codebooks start from the
    vectors with the smallest keys.

    Null vectors, and those with a null or non-finite component or one too large for exact
    64-bit distances (2**29 cells or so), take no part. Zeros follow vectors that are
    shorter than the longest or don't divide into equal parts. Repeated rows and keys are
    coded each on its own. An empty table gives an empty result. Other columns are ignored.
    """
    ship_package(vectors.sparkSession)
    width = math.ceil(longest(vectors, vector) / PARTS)
    largest = math.isqrt(2**60 // max(1, width * PARTS))
    given = vectors.select(
        F.col(key).alias("key"), F.array(label).alias("label"), as_doubles(vector).alias("vector")
    )

    def read(batches: Batches) -> Batches:
        for batch in batches:
            counts, cells = grid_cells(batch["vector"], CELLS_PER_UNIT, width * PARTS, largest)
            kept = [batch[name].filter(pa.array(counts)) for name in ("key", "label")]
            yield pa.RecordBatch.from_arrays([*kept, lists(cells)], ["key", "label", "x"])

    kinds = {field.name: field.dataType.simpleString() for field in given.schema}
    rows = given.mapInArrow(read, f"key {kinds['key']}, label {kinds['label']}, x array<bigint>")
    first = [row.x for row in rows.orderBy("key", "x").select("x").limit(ENTRIES).collect()]
    codebooks = [part.copy() for part in _split(np.array(first, np.int64).reshape(len(first), width * PARTS))]
    for _ in range(ROUNDS if first else 0):
        codebooks = _updated(rows, codebooks)

    def encode(batches: Batches) -> Batches:
        books = [Codebook(entries) for entries in codebooks]
        for batch in batches:
            if not len(batch):
                continue
            found = [book.nearest(own) for book, own in zip(books, _split(matrix(batch["x"])))]
            codes = np.stack([codes for codes, _ in found], axis=1).astype(np.uint8)
            columns = {
                "key": batch["key"],
                "label": batch["label"],
                "code": [own.tobytes().hex() for own in codes],
                "error": np.sum([distance for _, distance in found], axis=0),
            }
            yield pa.RecordBatch.from_pydict(columns)

    schema = f"key {kinds['key']}, label {kinds['label']}, code string, error long"
    coded = stored(rows.mapInArrow(encode, schema), "vector-codes")
    errors = coded.groupBy("label").agg(F.sum("error").alias("label_error"), F.count("*").alias("copies"))
    numbers = ",".join(str(x) for entries in codebooks for x in entries.ravel().tolist())
    return join_facts(coded, stored(errors, "label-errors"), ["label"], ["key", "code"]).select(
        F.col("key").alias(key),
        "code",
        "error",
        "label_error",
        F.lit(hashlib.sha256(numbers.encode()).hexdigest()).alias("codebooks_sha256"),
    )


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """The code of every embedding and its squared error."""
    return compress(table(spark, folder, "embeddings"), "vec_id", "embedding", "label")
