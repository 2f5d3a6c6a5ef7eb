"""Embedding columns as numpy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable(vectors: DataFrame) -> DataFrame:
    """Distinct (vec_id, embedding) whose components are all present and
    finite and not all zero."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (
        vectors.select(F.col("vec_id").cast("long"), "embedding").where("vec_id IS NOT NULL AND embedding IS NOT NULL")
        .where(finite & F.exists("embedding", lambda x: x != 0)).distinct()
    )


def matrix(column: pa.Array, width: int | None = None) -> np.ndarray:
    """One row per vector in double precision. Vectors of another length are
    cut or filled with zeros to ``width``, by default the longest length."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    ends, values = column.offsets.to_numpy(), column.values.to_numpy(zero_copy_only=False)
    sizes = np.diff(ends)
    width = width or int(sizes.max(initial=1))
    if (sizes == width).all():
        return values[ends[0] : ends[-1]].astype(np.float64).reshape(-1, width)
    out = np.zeros((len(column), width))
    for i, (a, b) in enumerate(zip(ends, ends[1:], strict=False)):
        out[i, : min(width, b - a)] = values[a : min(b, a + width)]
    return out


def unit(rows: np.ndarray) -> np.ndarray:
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)  # first, so that squares stay finite
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)
