"""Embedding vectors as exact integers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Largest size of an integer component, so that a squared distance of 64 of them fits in 64 bits.
LARGEST = 1 << 27


def usable(vector: Column) -> Column:
    """True for vectors that are not NULL and hold no NULL and no NaN or infinite entry."""
    finite = lambda c: c.isNotNull() & (F.abs(c.cast("double")) < float("inf"))
    return F.coalesce(F.forall(vector, finite), F.lit(False))


def as_integers(table: DataFrame, vector: str = "embedding") -> DataFrame:
    """``vec_id, x`` for each usable vector, where x holds floor(256 * component).

    Integers make sums and distances exact, whatever the order of the rows.  A component beyond
    2 ** 27 raises an error, because distances would not fit."""
    scaled = lambda c: F.floor(c.cast("double") * 256)
    fits = lambda c: F.when(F.abs(c.cast("double") * 256) <= LARGEST, scaled(c)).otherwise(
        F.raise_error(F.lit("vector component beyond 2 ** 27 / 256")).cast("long"))
    return table.filter(usable(F.col(vector))).select("vec_id", F.transform(vector, fits).cast("array<int>").alias("x"))


def matrix(column: pa.Array, size: int) -> np.ndarray:
    """The lists of an Arrow column, all of ``size`` numbers, as the rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def rows_of(values: np.ndarray) -> pa.ListArray:
    """The rows of a matrix as an Arrow list column."""
    ends = np.arange(0, values.size + 1, values.shape[1], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values.ravel()))
