"""Shards from a consistent-hash ring with virtual nodes and bounded loads.

Every row hashes to a cell of a ring. Virtual nodes of the shards lie on the
ring, and a cell belongs to the first node clockwise. A shard takes rows up to
its capacity; what overflows continues clockwise to the next shard with room.
Only the number of rows per cell reaches the driver, never a key: the plan says
which ranks of a cell go to which shard, and a join carries it out.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from policylens.llm.storage import table

SHARDS = 8
NODES_PER_SHARD = 256
ROWS_PER_CELL = 50_000
LEAST_CELLS = 4096
PLAN_SCHEMA = "cell long, first_rank long, last_rank long, shard int, first_slot long"


def ring_nodes(shards: int, cells: int, nodes_per_shard: int = NODES_PER_SHARD) -> list[tuple[int, int]]:
    """(cell, shard) of every virtual node in clockwise order.

    A node's place depends on its shard and number alone, so another shard adds
    nodes and moves none.
    """
    nodes = []
    for shard in range(shards):
        for node in range(nodes_per_shard):
            digest = hashlib.blake2b(f"{shard}/{node}".encode(), digest_size=8).digest()
            nodes.append((int.from_bytes(digest, "big") * cells >> 64, shard))
    return sorted(nodes)


def bounded_loads(
    rows_per_cell: dict[int, int], nodes: list[tuple[int, int]], capacity: list[int]
) -> list[tuple[int, int, int, int, int]]:
    """Plan rows (cell, first rank, last rank, shard, first slot); capacities must hold all rows."""
    load = [0] * len(capacity)
    plan: list[tuple[int, int, int, int, int]] = []

    def give(cell: int, first: int, count: int, shard: int) -> int:
        taken = min(count, capacity[shard] - load[shard])
        if taken:
            plan.append((cell, first, first + taken - 1, shard, load[shard]))
            load[shard] += taken
        return taken

    overflow = []
    at = 0
    for cell in sorted(rows_per_cell):
        while at < len(nodes) and nodes[at][0] < cell:
            at += 1
        count = rows_per_cell[cell]
        taken = give(cell, 1, count, nodes[at % len(nodes)][1])
        if taken < count:
            overflow.append((cell, 1 + taken, count - taken, at))
    for cell, first, count, at in overflow:
        while count:
            at += 1
            taken = give(cell, first, count, nodes[at % len(nodes)][1])
            first, count = first + taken, count - taken
    return plan


def shard_rows(rows: DataFrame, key: str, shards: int = SHARDS) -> DataFrame:
    """``rows`` with ``shard`` and ``slot``; row counts of two shards differ by one at most.

    Slots count the rows of a shard from 0 without gaps. A null key is a key like
    any other. Rows with equal keys share a cell and are ranked by their other
    columns; rows that are equal throughout may swap places. Columns already named
    ``shard`` or ``slot`` are replaced.
    """
    spark = rows.sparkSession
    rows = rows.drop("shard", "slot")
    total = rows.count()
    cells = LEAST_CELLS
    while cells * ROWS_PER_CELL < total:
        cells *= 2
    bits = cells.bit_length() - 1
    spot = F.xxhash64(F.col(key))
    cell = F.shiftrightunsigned(spot, 64 - bits)
    counts = {r["cell"]: r["count"] for r in rows.groupBy(cell.alias("cell")).count().collect()}
    capacity = [total // shards + (shard < total % shards) for shard in range(shards)]
    plan = spark.createDataFrame(
        bounded_loads(counts, ring_nodes(shards, cells), capacity), PLAN_SCHEMA
    )
    order = Window.partitionBy("_cell").orderBy("_spot", *[F.col(c) for c in rows.columns])
    ranked = rows.withColumns({"_cell": cell, "_spot": spot}).withColumn(
        "_rank", F.row_number().over(order).cast("long")
    )
    return ranked.join(
        plan,
        (ranked["_cell"] == plan["cell"]) & ranked["_rank"].between(plan["first_rank"], plan["last_rank"]),
    ).select(
        *[ranked[c] for c in rows.columns],
        plan["shard"],
        (plan["first_slot"] + ranked["_rank"] - plan["first_rank"]).alias("slot"),
    )


def text_size(text: Column) -> Column:
    """UTF-8 bytes of a text plus one; a null text has none."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard and slot, with its size and text checksum."""
    text = F.col("text")
    documents = table(spark, folder, "documents").select(
        "doc_id",
        text_size(text).alias("size"),
        F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"),
    )
    return shard_rows(documents, "doc_id").select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
