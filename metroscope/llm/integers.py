"""Vectors as small integers, so that sums and products of them are exact."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What one unit of a component becomes, and the integers that are too large for exact products.
SCALE = 256
TOO_LARGE = 1 << 22


def integer_vectors(vectors: DataFrame, keep: list[str | Column], scale: int = SCALE) -> DataFrame:
    """The columns ``keep`` and ``x``: every component c of ``embedding`` as floor(scale * c).

    Null vectors and those with a null or non-finite component, or one of TOO_LARGE or
    more after scaling, are left out, as are vectors of another than the most common length.
    """
    x = F.transform(F.col("embedding").cast("array<double>"), lambda c: c * scale)
    fine = (vectors.select(*keep, x.alias("x")).where(F.size("x") > 0)
            .where(F.forall("x", lambda c: F.coalesce((F.abs(c) < TOO_LARGE), F.lit(False)))))
    common = fine.groupBy(F.size("x").alias("n")).count().orderBy(F.col("count").desc(), "n").limit(1).first()
    return (fine.where(F.size("x") == (common["n"] if common else 0))
            .withColumn("x", F.transform("x", lambda c: F.floor(c).cast("int"))))


def as_matrix(column: pa.Array) -> np.ndarray:
    """A column of equally long vectors as the rows of a matrix of 64-bit integers."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(np.int64)
