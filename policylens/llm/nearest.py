"""Exact top-k search by inner product, with distributed histograms of scores.

Queries and candidates are packed in blocks, and every query block meets every
candidate block. Each pass scores everything and counts the scores per bin of the
range that still holds a query's k-th best score; the counts add up over all
candidates, and the bin with the k-th value is the next range. When bins are one
wide, that value is known exactly. A last pass keeps scores at or above it.
Tasks exchange a few counts per query and block, never the scores.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from policylens.config import ship_package
from policylens.llm.storage import stored, table

NEIGHBOURS = 5
QUERY_EVERY = 50
CELLS_PER_UNIT = 256
BINS = 4096
QUERY_BLOCK = 512
CANDIDATE_BLOCK = 8192
# Up to this size, query blocks are sent to every executor.
BROADCAST_BYTES = 8 << 20
# Groups of candidate blocks that larger queries are copied to.
SALTS = 32
BLOCK_SCHEMA = "dims int, n int, most double, ids binary, cells binary"


def _blocks(vectors: DataFrame, rows: int, extra: str = "") -> DataFrame:
    """Vectors (``id``, ``cells``) of equal dimension in blocks of at most ``rows``.

    ``extra`` names a column of longs that goes along.
    """

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for dims, same in batch.groupby(batch["cells"].map(len)):
                for at in range(0, len(same), rows):
                    part = same.iloc[at : at + rows]
                    cells = np.stack([np.asarray(c, np.int64) for c in part["cells"]])
                    block = {
                        "dims": dims,
                        "n": len(part),
                        "most": float(np.abs(cells.astype(float)).max(initial=0)),
                        "ids": part["id"].to_numpy(np.int64).tobytes(),
                        "cells": cells.tobytes(),
                    }
                    if extra:
                        block[extra] = part[extra].to_numpy(np.int64).tobytes()
                    yield pd.DataFrame([block])

    return vectors.mapInPandas(pack, BLOCK_SCHEMA + (f", {extra} binary" if extra else ""))


def _scores(row: object) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query ids, candidate ids and their scores; a query's own row has the lowest score."""
    queries = np.frombuffer(row.q_cells, np.int64).reshape(row.q_n, row.dims)
    candidates = np.frombuffer(row.cells, np.int64).reshape(row.n, row.dims)
    if row.q_most * row.most * row.dims < 2**53:  # doubles hold every sum exactly
        scores = (queries.astype(float) @ candidates.astype(float).T).astype(np.int64)
    else:
        scores = queries @ candidates.T
    query_ids, ids = np.frombuffer(row.q_ids, np.int64), np.frombuffer(row.ids, np.int64)
    scores[query_ids[:, None] == ids[None, :]] = np.iinfo(np.int64).min
    return query_ids, ids, scores


def _paired(queries: DataFrame, candidates: DataFrame) -> DataFrame:
    """Every query block with every candidate block of its dimension.

    Most vectors have the same dimension, so a shuffle by it alone would bring all
    blocks into one task. Salts deal the candidate blocks out to many.
    """
    size = queries.agg(F.sum(F.length("cells"))).first()[0] or 0
    queries = queries.withColumnsRenamed({c: f"q_{c}" for c in queries.columns})
    same_dims = F.col("q_dims") == F.col("dims")
    if size <= BROADCAST_BYTES:
        return candidates.join(F.broadcast(queries), same_dims)
    copies = queries.withColumn("q_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    salted = candidates.withColumn("salt", F.pmod(F.xxhash64("ids"), F.lit(SALTS)).cast("int"))
    return salted.join(copies.hint("merge"), same_dims & (F.col("q_salt") == F.col("salt"))).drop("salt", "q_salt")


def top_k(vectors: DataFrame, is_query: str, k: int = NEIGHBOURS) -> DataFrame:
    """Each query's k best other rows: ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``vectors`` has ``id`` and ``cells`` (array of longs); ``is_query`` is a SQL
    condition on them. Ties go to the smaller id. Only vectors of the query's own
    dimension are candidates; with fewer than k of them, all are returned. An id that
    several rows hold is one query, and each of its rows is a candidate for others.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    candidates = stored(_blocks(vectors, CANDIDATE_BLOCK), "candidate-blocks")
    most, dims = candidates.agg(F.max("most"), F.max("dims")).first()
    bound = int(most or 0) ** 2 * (dims or 0) + 1
    width = 1
    while width * BINS < 2 * bound:
        width *= BINS
    queries = vectors.filter(is_query).select("id", "cells").dropDuplicates(["id"])
    ranges = queries.select(F.col("id").alias("query_id"), F.lit(-bound).cast("long").alias("low"))
    while True:
        low = ranges.withColumnRenamed("query_id", "id")
        blocks = stored(_blocks(queries.join(low, "id"), QUERY_BLOCK, "low"), "query-blocks")
        if not width:
            break
        counts = _paired(blocks, candidates).mapInPandas(
            _histograms(width, k), "query_id long, bin long, n long"
        )
        above = Window.partitionBy("query_id").orderBy(F.desc("bin"))
        ranges = stored(
            counts.groupBy("query_id", "bin")
            .agg(F.sum("n").alias("n"))
            .withColumn("above", F.sum("n").over(above))
            .groupBy("query_id")
            .agg(F.coalesce(F.max(F.when(F.col("above") >= k, F.col("bin"))), F.min("bin")).alias("low")),
            "score-ranges",
        )
        width //= BINS
    best = _paired(blocks, candidates).mapInPandas(_at_least(k), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        best.withColumn("rank", F.row_number().over(order))
        .filter(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def _histograms(width: int, k: int):
    """Counts per bin from the highest score down, as far as a block can hold the k-th value.

    A bin is named by its lowest score. Scores above the range count in its highest bin's
    place above it, so that ranks stay right.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                query_ids, _, scores = _scores(row)
                out = []
                for query, low, own in zip(query_ids, np.frombuffer(row.q_low, np.int64), scores):
                    own = own[own >= low]
                    bins, counts = np.unique((own - low) // width, return_counts=True)
                    bins, counts = bins[::-1], counts[::-1]
                    needed = int(np.searchsorted(np.cumsum(counts), k)) + 1
                    out += [(query, low + b * width, n) for b, n in zip(bins[:needed], counts[:needed])]
                yield pd.DataFrame(out, columns=["query_id", "bin", "n"])

    return count


def _at_least(k: int):
    """The best k scores of a block that reach the query's k-th value."""

    def keep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                query_ids, ids, scores = _scores(row)
                out = []
                for query, low, own in zip(query_ids, np.frombuffer(row.q_low, np.int64), scores):
                    found = np.flatnonzero(own >= low)
                    found = found[np.lexsort((ids[found], -own[found]))][:k]
                    out += [(query, ids[i], own[i]) for i in found]
                yield pd.DataFrame(out, columns=["query_id", "vec_id", "score"])

    return keep


def cells(vector: str) -> Column:
    """floor(256 x) of each component; null if the vector or a component is null or not finite."""
    x = F.transform(vector, lambda v: v.cast("double"))
    odd = F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    return F.when(~odd, F.transform(x, lambda v: F.floor(v * CELLS_PER_UNIT)))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The best matches of every fiftieth embedding among all others."""
    vectors = table(spark, folder, "embeddings").select(
        F.col("vec_id").alias("id"), cells("embedding").alias("cells")
    )
    return top_k(vectors.filter("cells is not null"), f"id % {QUERY_EVERY} = 0")
