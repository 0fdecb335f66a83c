"""Whitens embeddings: uncorrelated components of variance one.

Vectors are read on an integer grid, and equal ones are grouped first, so each
distinct vector is multiplied once, weighing one or as often as it occurs. Sums on the
grid are exact. Tasks multiply centred blocks of vectors into one small matrix each;
only those matrices meet, and their size depends on the dimension alone. The distinct
vectors are then whitened and joined back to all rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from policylens.config import ship_package
from policylens.llm.joins import join_facts
from policylens.llm.storage import stored, table
from policylens.llm.vectors import as_doubles, grid_cells, lists, longest, matrix

CELLS_PER_UNIT = 64
COMPONENTS = 16
# Sums of a billion components up to this stay within 64 bits.
LARGEST_CELL = 2**32
# Smaller shares of the variance are rounding errors of a direction in which nothing varies.
LEAST_SHARE = 1e-12

Batches = Iterator[pa.RecordBatch]


def _weights(batch: pa.RecordBatch, weighted: bool) -> np.ndarray:
    return batch["copies"].to_numpy() if weighted else np.ones(len(batch), np.int64)


def _added(frame: DataFrame, add: Callable[[pa.RecordBatch], np.ndarray], kind: str) -> np.ndarray:
    """The sum of ``add(batch)``, an array of one fixed length, over a whole table."""

    def total(batches: Batches) -> Batches:
        sums = sum(add(batch) for batch in batches if len(batch))
        if np.ndim(sums):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(sums), dtype=np.int32)), pa.array(sums)], ["at", "value"])

    parts = frame.mapInArrow(total, f"at int, value {kind}").groupBy("at").agg(F.sum("value").alias("value"))
    return np.array([row.value for row in sorted(parts.collect())])


def covariance(frame: DataFrame, column: str, means: np.ndarray, scale: int, weighted: bool) -> np.ndarray:
    """Covariance of the rows ``column / scale`` around ``means / scale``; a row weighs one or its ``copies``."""

    def products(batch: pa.RecordBatch) -> np.ndarray:
        centred = _centred(matrix(batch[column]), means, scale)
        return ((centred * _weights(batch, weighted)[:, None]).T @ centred).ravel()

    return _added(frame, products, "double").reshape(len(means), -1)


def _centred(rows: np.ndarray, sums: np.ndarray, n: int) -> np.ndarray:
    """rows - sums / n; whole numbers are subtracted exactly before they are divided."""
    return (n * rows - sums) / n


def _deviations(rows: np.ndarray, sums: np.ndarray, n: int) -> list[int | None]:
    """Sum of (n * x - sum)**2 of each row; null where 64 bits can't hold it."""
    far = n * rows - sums
    if not rows.size or int(np.abs(far).max()) ** 2 * rows.shape[1] < 2**63:
        return (far * far).sum(axis=1).tolist()
    exact = (sum(x * x for x in row) for row in far.tolist())
    return [value if value < 2**63 else None for value in exact]


def principal_axes(variances: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``most`` eigenvalues, falling, with their unit eigenvectors in columns; none without variance."""
    values, axes = np.linalg.eigh(variances)
    order = np.argsort(-values, kind="stable")[:most]
    order = order[values[order] > LEAST_SHARE * np.trace(variances)]
    return values[order], axes[:, order]


def whiten(
    vectors: DataFrame, key: str, vector: str, components: int = COMPONENTS, weighted: bool = False
) -> DataFrame:
    """Whitened components of each vector, a row per vector and component.

    Columns: ``key``, ``component`` (from 1, by falling variance), ``n`` (the weight of all
    vectors), ``deviation`` (n**2 times the squared distance from the mean, in grid cells;
    null beyond 64 bits), ``whitened``, ``explained`` (the component's share of the
    variance) and ``identity_error`` (how far the covariance of the result is from the
    identity). Distinct vectors weigh one, or ``weighted``, as often as they occur.

    Null vectors, and those with a null or non-finite component or one beyond
    ``LARGEST_CELL`` cells, take no part; zeros follow shorter vectors. Repeated rows
    and keys are returned as often as they occur. A direction in which nothing varies
    is no component, so equal vectors have none and give no rows. Other columns are ignored.
    """
    ship_package(vectors.sparkSession)
    dims = longest(vectors, vector)
    given = vectors.select(F.col(key).alias("key"), as_doubles(vector).alias("vector"))

    def read(batches: Batches) -> Batches:
        for batch in batches:
            counts, cells = grid_cells(batch["vector"], CELLS_PER_UNIT, dims, LARGEST_CELL)
            yield pa.RecordBatch.from_arrays([batch["key"].filter(pa.array(counts)), lists(cells)], ["key", "x"])

    kind = given.schema["key"].dataType.simpleString()
    rows = given.mapInArrow(read, f"key {kind}, x array<bigint>")
    distinct = stored(rows.groupBy("x").agg(F.count("*").alias("copies")), "distinct-vectors")
    weight = F.sum("copies") if weighted else F.count("*")
    n = distinct.agg(weight).first()[0] or 0
    sums = _added(distinct, lambda batch: _weights(batch, weighted) @ matrix(batch["x"]), "long")
    if n and dims:
        variances = covariance(distinct, "x", sums, n, weighted) / n
    else:
        variances = np.zeros((dims, dims))
    values, axes = principal_axes(variances, components)
    to_white = axes / np.sqrt(values)

    def project(batches: Batches) -> Batches:
        for batch in batches:
            cells = matrix(batch["x"])
            columns = {
                "x": batch["x"],
                "copies": batch["copies"],
                "deviation": pa.array(_deviations(cells, sums, n), pa.int64()),
                "whitened": lists(_centred(cells, sums, n) @ to_white),
            }
            yield pa.RecordBatch.from_pydict(columns)

    if not len(values):
        distinct = distinct.limit(0)
    schema = "x array<bigint>, copies long, deviation long, whitened array<double>"
    white = stored(distinct.mapInArrow(project, schema), "whitened-vectors")
    error = None
    if len(values):
        means = _added(white, lambda batch: _weights(batch, weighted) @ matrix(batch["whitened"]), "double") / n
        found = covariance(white, "whitened", means, 1, weighted) / n
        error = float(np.abs(found - np.eye(len(values))).max())
    shares = F.array(*[F.lit(float(share)) for share in values / np.trace(variances)]).cast("array<double>")
    return (
        join_facts(rows, white, ["x"], ["key"])
        .select("key", "deviation", F.posexplode("whitened").alias("at", "whitened"))
        .select(
            F.col("key").alias(key),
            (F.col("at") + 1).alias("component"),
            F.lit(n).cast("long").alias("n"),
            "deviation",
            "whitened",
            F.get(shares, F.col("at")).alias("explained"),
            F.lit(error).cast("double").alias("identity_error"),
        )
    )


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The leading whitened components of every embedding."""
    return whiten(table(spark, folder, "embeddings"), "vec_id", "embedding")
