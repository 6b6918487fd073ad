"""Whitening embeddings: uncorrelated components of unit variance, repeated vectors counted as told.

Rows with the same integer vector are grouped first. The covariance is fitted on the
distinct vectors, weighted by their number of copies or by one, and each distinct
vector is whitened once; a join gives the result back to every row.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metroscope.llm.integers import as_matrix, integer_vectors
from metroscope.llm.tables import read_table
from metroscope.sources.files import store

COMPONENTS = 4
#: Components with less than this share of the variance have none but rounding errors.
LEAST_SHARE = 1e-12


def _summed(rows: DataFrame, measure: Callable[[np.ndarray, np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum over all rows of a fixed number of cells; partitions send one partial sum each.

    ``measure`` takes the vectors of a batch and their weights.
    """
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = measure(batch.column(0), batch.column(1).to_numpy()[:, None])
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size, dtype=np.int32)), pa.array(total.ravel())],
                                             ["cell", "value"])
    cells = (rows.mapInArrow(partial, f"cell int, value {kind}").groupBy("cell").agg(F.sum("value").alias("value"))
             .orderBy("cell").collect())
    return np.array([c["value"] for c in cells])


def _deviations(x: np.ndarray, n: int, sums: np.ndarray) -> list[int | None]:
    """Sum over the components of (n * x - sums)^2, exact; null where it exceeds 64 bits."""
    off = x * n - sums
    if int(np.abs(off).max()) ** 2 * x.shape[1] < 1 << 63:
        return (off * off).sum(axis=1).tolist()
    exact = [sum(v * v for v in row) for row in off.tolist()]
    return [v if v < 1 << 63 else None for v in exact]


def whiten_vectors(vectors: DataFrame, components: int = COMPONENTS, weigh_copies: bool = False) -> DataFrame:
    """Whitened components of ``vectors(vec_id, embedding, ...)``, one row per vector and component.

    Vectors x are the embeddings as integers, see ``integer_vectors``, which also says
    which rows take no part. Each distinct x counts once, or once per row that has it
    with ``weigh_copies``. n is the summed weight and S the weighted sum per dimension.

    Returns ``vec_id, component`` (from 1, by falling variance), ``n``, ``deviation``
    (squared length of n * x - S; null beyond 64 bits), ``whitened``, ``explained``
    (the component's share of all variance) and ``identity_error`` (the largest
    difference between the covariance of the whitened vectors and the identity).
    A component without variance has a null ``whitened``. Repeated rows and null ids
    are returned as they come; an empty table gives no rows.
    """
    rows = integer_vectors(vectors, ["vec_id"])
    distinct = store(rows.groupBy("x").agg(F.count("*").alias("copies"))
                     .select("x", (F.col("copies") if weigh_copies else F.lit(1).cast("long")).alias("weight")),
                     "distinct-vectors")
    totals = _summed(distinct, lambda x, w: np.append((as_matrix(x) * w).sum(axis=0), w.sum()), "long")
    if not totals.size:
        totals = np.array([0, 1])
    n, sums = int(totals[-1]), totals[:-1]
    size, mean = len(sums), sums / n

    def products(x: pa.Array, w: np.ndarray) -> np.ndarray:
        centred = as_matrix(x) - mean
        return (centred * w).T @ centred
    covariance = _summed(distinct, products, "double") / n
    values, axes = np.linalg.eigh(covariance.reshape(size, size) if covariance.size else np.zeros((size, size)))
    values, axes = values[::-1][:components], axes[:, ::-1][:, :components]
    axes = axes * np.where(axes[np.abs(axes).argmax(axis=0), np.arange(axes.shape[1])] < 0, -1, 1)
    variance = float(np.trace(covariance.reshape(size, size))) if covariance.size else 0.0
    varied = values > LEAST_SHARE * variance
    scaled = axes[:, varied] / np.sqrt(values[varied])

    def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = as_matrix(batch.column(0))
                white = np.full((len(x), len(values)), np.nan)
                white[:, varied] = (x - mean) @ scaled
                flat = pa.array(white.ravel(), from_pandas=True)
                offsets = pa.array(np.arange(len(x) + 1, dtype=np.int32) * len(values))
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(_deviations(x, n, sums), pa.int64()),
                     pa.ListArray.from_arrays(offsets, flat)], ["x", "weight", "deviation", "white"])
    white = store(distinct.mapInArrow(whiten, "x array<int>, weight long, deviation long, white array<double>"),
                  "whitened-vectors")
    present = int(varied.sum())

    def spread(column: pa.Array, w: np.ndarray) -> np.ndarray:
        y = column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)[:, varied]
        return (y * w).T @ y
    measured = _summed(white.select("white", "weight"), spread, "double") / n
    error = float(np.abs(measured.reshape(present, present) - np.eye(present)).max()) if present else 0.0
    shares = F.array(*[F.lit(float(v / variance) if variance else 0.0) for v in values])
    return (rows.join(white, "x").select("vec_id", "deviation", F.posexplode("white").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation",
                    "whitened", F.get(shares, F.col("at")).alias("explained"), F.lit(error).alias("identity_error")))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first whitened components of all embeddings, copies counted once."""
    return whiten_vectors(read_table(spark, data_dir, "embeddings"))
