"""Columns of vectors: which ones can be used, and as numpy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_finite(vector: Column | str) -> Column:
    """True for a vector without missing, infinite or undefined components."""
    vector = F.col(vector) if isinstance(vector, str) else vector
    whole = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & F.coalesce(whole, F.lit(False))


def longest(vectors: DataFrame, vector: str) -> int:
    """Number of components of the longest vector; 0 when there is none."""
    return vectors.agg(F.max(F.size(vector))).first()[0] or 0


def matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """One row per vector, filled up with zeros to `width` columns."""
    lengths = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(vectors), width))
    out[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return out
