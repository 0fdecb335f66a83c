"""Vectors of a table as integer matrices, one Arrow batch at a time."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def as_doubles(vector: str) -> Column:
    return F.col(vector).cast("array<double>")


def longest(vectors: DataFrame, vector: str) -> int:
    """Most components of any vector; 0 without vectors."""
    return vectors.agg(F.max(F.when(F.col(vector).isNotNull(), F.size(vector)))).first()[0] or 0


def matrix(lists: pa.Array) -> np.ndarray:
    """Lists of equal length without nulls as rows."""
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1 if len(lists) else 0)


def lists(rows: np.ndarray) -> pa.Array:
    """The rows of a matrix as lists."""
    count, width = rows.shape
    return pa.ListArray.from_arrays(pa.array(np.arange(count + 1) * width, pa.int32()), pa.array(rows.ravel()))


def grid_cells(vectors: pa.Array, per_unit: int, dims: int, largest: int) -> tuple[np.ndarray, np.ndarray]:
    """Which vectors count, and their components as floor(per_unit * x).

    Zeros follow the components of a vector that has fewer than ``dims``. A vector
    counts unless it is null or a component is null, not finite or beyond ``largest``
    on the grid.
    """
    lengths = pc.fill_null(pc.list_value_length(vectors), 0).to_numpy()
    values = vectors.flatten().to_numpy(zero_copy_only=False)  # nulls become NaN
    row = np.repeat(np.arange(len(lengths)), lengths)
    place = np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    cells = np.zeros((len(lengths), dims))
    cells[row, place] = np.floor(values * per_unit)
    counts = vectors.is_valid().to_numpy(zero_copy_only=False) & (np.abs(cells) <= largest).all(axis=1)
    return counts, cells[counts].astype(np.int64)
