"""Vector columns as whole numbers and as matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def whole_vectors(vectors: DataFrame, scale: int = 1024, keep: tuple[str, ...] = ()) -> DataFrame:
    """(vec_id, vector) with components floor(scale * x); unusable vectors are left out.

    Those are null or hold null, infinite or NaN components. Columns named in ``keep`` stay.
    """
    x = F.col("embedding").cast("array<double>")
    fine = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return vectors.where(F.coalesce(fine, F.lit(False))).select(
        "vec_id", F.transform(x, lambda v: F.floor(v * scale)).alias("vector"), *keep
    )


def matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Rows of a list column, with zeros after the shorter ones."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    lengths = np.diff(column.offsets.to_numpy())
    flat = column.flatten().to_numpy()
    if len(lengths) and (lengths == width).all():
        return flat.reshape(-1, width)
    out = np.zeros((len(lengths), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = flat
    return out
