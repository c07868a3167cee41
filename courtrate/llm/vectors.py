"""Vector columns as numpy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(vector: Column) -> Column:
    """Whether a vector is there and has no entry that is null, NaN or infinite."""
    broken = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~broken, F.lit(False))


def matrix(lists: pa.Array, kind: type, width: int | None = None) -> np.ndarray:
    """One row per list; shorter lists are filled up with zeros."""
    offsets = lists.offsets.to_numpy().astype(np.int64)
    sizes = np.diff(offsets)
    width = int(sizes.max(initial=0)) if width is None else width
    values = lists.values.slice(offsets[0], offsets[-1] - offsets[0]).to_numpy()
    if (sizes == width).all():
        return values.reshape(len(lists), width).astype(kind)
    out = np.zeros((len(lists), width), kind)
    at = np.arange(len(values)) - np.repeat(offsets[:-1] - offsets[0], sizes)
    out[np.repeat(np.arange(len(lists)), sizes), at] = values
    return out
