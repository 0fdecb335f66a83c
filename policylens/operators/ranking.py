"""Counting and ranking.

Counts use Spark's partial aggregation, so each task sends at most one row
per key through the shuffle whatever the key skew. Ties break by key
ascending in UTF-8 byte order, Spark's default string order. Top-k over a
whole table plans as ``TakeOrderedAndProject``; top-k per group filters a
``row_number`` so that Spark applies a per-task group limit before the
shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def count_by(df: DataFrame, *keys: str, name: str = "entries") -> DataFrame:
    """Rows per key (64-bit); repeated rows count each time."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def count_by_state(df: DataFrame) -> DataFrame:
    return count_by(df, "state")


def sort_by_entries(counts: DataFrame, key: str = "state", value: str = "entries") -> DataFrame:
    return counts.orderBy(F.col(value).desc(), F.col(key).asc())


def top_states(counts: DataFrame, k: int = 10, key: str = "state", value: str = "entries") -> DataFrame:
    """The ``k`` first rows by value descending, key ascending; ties at the cut add nothing."""
    return sort_by_entries(counts, key, value).limit(k)


def with_position(
    df: DataFrame,
    order: list,
    partition: tuple[str, ...] = (),
    name: str = "position",
) -> DataFrame:
    """Adds a 1-based, distinct ``position`` in ``order`` within each partition."""
    window = Window.partitionBy(*partition).orderBy(*order) if partition else Window.orderBy(*order)
    return df.withColumn(name, F.row_number().over(window))


def top_k_per_group(
    df: DataFrame,
    group: tuple[str, ...],
    order: list,
    k: int,
    name: str = "position",
) -> DataFrame:
    """The first ``k`` rows of each group in ``order``, numbered from 1."""
    return with_position(df, order, group, name).where(F.col(name) <= k)
