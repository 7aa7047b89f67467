"""Which stored vectors can be compared, and reading them in Arrow batches."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable(df: DataFrame, vector_col: str) -> DataFrame:
    """Rows whose vector has a direction: not null, not all zero, every component finite.

    Where lengths differ, components that a shorter vector lacks count as zero.
    """
    vector = F.col(vector_col)
    finite = df.filter(
        F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists(vector, lambda x: x != 0)
    )
    shortest, longest = finite.select(F.size(vector_col).alias("n")).agg(F.min("n"), F.max("n")).first()
    if shortest == longest:
        return finite
    zeros = F.array_repeat(F.lit(0).cast(df.schema[vector_col].dataType.elementType), F.lit(longest) - F.size(vector))
    return finite.withColumn(vector_col, F.concat(vector, zeros))


def matrix(table: pa.Table | pa.RecordBatch, name: str) -> np.ndarray:
    """The vectors of a list column as rows of a double-precision matrix."""
    column = table.column(name)
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def directions(rows: np.ndarray) -> np.ndarray:
    """Rows scaled to unit length, without overflow for very large or small components."""
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)
