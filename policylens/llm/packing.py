"""Packs documents into training sequences by minimum bin slack.

Documents are tokenized, closed by an end id, and cut only where they are longer
than a sequence. For each sequence, a subset-sum search over the lengths still
available finds the fullest combination, which is then removed. Equal lengths are
interchangeable, so the search works on how many pieces each length has: its
input and its plan depend on the sequence length and not on the number of
documents. A join on length and rank then gives every piece its place.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from policylens.config import ship_package
from policylens.llm.storage import stored, table
from policylens.llm.tokens import text_encoder, tokenizer_file

SEQUENCE_TOKENS = 1024
END_ID = 2
TEXTS_AT_ONCE = 200
ROWS_PER_BUCKET = 100_000
PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"
PLAN_SCHEMA = "length long, first_rank long, last_rank long, first_sequence long, offset long"


def cuts(tokens: int, capacity: int) -> list[tuple[int, int]]:
    """(start, length) of a document's pieces: all full, but the first may be shorter."""
    first = (tokens - 1) % capacity + 1
    return [(0, first)] + [(start, capacity) for start in range(first, tokens, capacity)]


def token_pieces(
    documents: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS, with_ids: bool = False
) -> DataFrame:
    """A row per piece of each document (``doc_id``, ``text``); a null text is empty.

    ``with_ids`` adds the ids as binary, little-endian unsigned 32-bit.
    """
    ship_package(documents.sparkSession)
    end = END_ID.to_bytes(4, "little")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = text_encoder(tokenizer).encode
        names = ["doc_id", "piece", "start", "length", "ids_crc32"] + ["ids"] * with_ids
        for batch in batches:
            for at in range(0, len(batch), TEXTS_AT_ONCE):
                part = batch.iloc[at : at + TEXTS_AT_ONCE]
                rows = []
                for doc_id, text in zip(part["doc_id"], part["text"]):
                    ids = encode(text or "") + end
                    for piece, (start, length) in enumerate(cuts(len(ids) // 4, capacity)):
                        own = ids[4 * start : 4 * (start + length)]
                        rows.append((doc_id, piece, start, length, zlib.crc32(own)) + (own,) * with_ids)
                yield pd.DataFrame(rows, columns=names)

    schema = PIECES_SCHEMA + ", ids binary" * with_ids
    return documents.select("doc_id", "text").mapInPandas(cut, schema)


def fullest(available: Counter[int], capacity: int) -> Counter[int]:
    """The longest available length and those that fill the rest best.

    Bit n of ``reach`` says that lengths adding up to n exist. Longer lengths come
    first, so short ones stay for later sequences.
    """
    lengths = sorted(available, reverse=True)
    room = capacity - lengths[0]
    mask = (1 << room + 1) - 1
    reach, steps = 1, []
    for length in lengths:
        count = min(available[length] - (length == lengths[0]), room // length)
        if count <= 0:
            continue
        steps.append((length, count, reach))
        part = 1
        while count:
            part = min(part, count)
            reach |= reach << part * length & mask
            count -= part
            part *= 2
        if reach >> room & 1:
            break
    total = reach.bit_length() - 1
    chosen = Counter({lengths[0]: 1})
    for length, count, before in reversed(steps):
        uses = next(n for n in range(count + 1) if total >= n * length and before >> total - n * length & 1)
        if uses:
            chosen[length] += uses
            total -= uses * length
    return chosen


def packing_plan(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Rows (length, first rank, last rank, first sequence, offset) that place all pieces."""
    available = Counter({length: count for length, count in counts.items() if count})
    ranks = Counter({length: 1 for length in available})
    plan, sequence = [], 0
    while available:
        chosen = fullest(available, capacity)
        times = min(available[length] // uses for length, uses in chosen.items())
        offset = 0
        for length, uses in chosen.items():
            for _ in range(uses):
                plan.append((length, ranks[length], ranks[length] + times - 1, sequence, offset))
                ranks[length] += times
                offset += length
            available[length] -= uses * times
            if not available[length]:
                del available[length]
        sequence += times
    return plan


def place(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` (a stored table) with ``sequence_id`` and ``offset``.

    Pieces of one length are ranked in hash buckets whose counts add up, so a
    length that very many documents share isn't ranked in one task.
    """
    spark = pieces.sparkSession
    buckets = max(64, math.ceil(pieces.count() / ROWS_PER_BUCKET))
    dealt = pieces.withColumn("_bucket", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(buckets)))
    sizes = dealt.groupBy("length", "_bucket").agg(F.count("*").alias("_size"))
    earlier = Window.partitionBy("length").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    bases = sizes.select(
        "length", "_bucket", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_base")
    )
    order = Window.partitionBy("length", "_bucket").orderBy("doc_id", "piece", "ids_crc32")
    ranked = (
        dealt.withColumn("_place", F.row_number().over(order))
        .join(bases, ["length", "_bucket"])
        .withColumn("_rank", F.col("_base") + F.col("_place"))
    )
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = spark.createDataFrame(packing_plan(counts, capacity), PLAN_SCHEMA)
    plan = plan.withColumnRenamed("length", "_length")
    # The plan's size depends on the capacity alone.
    return ranked.join(
        F.broadcast(plan),
        (F.col("length") == F.col("_length")) & F.col("_rank").between(F.col("first_rank"), F.col("last_rank")),
    ).select(
        *[ranked[c] for c in pieces.columns],
        (F.col("first_sequence") + F.col("_rank") - F.col("first_rank")).alias("sequence_id"),
        "offset",
    )


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every piece of every document with its sequence and its place in it."""
    documents = table(spark, folder, "documents")
    return place(stored(token_pieces(documents, tokenizer_file()), "token-pieces"))


def pack_sequences(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """The packed pieces of the given documents with their token ids."""
    return place(stored(token_pieces(documents, tokenizer_file(), with_ids=True), "token-pieces"))
