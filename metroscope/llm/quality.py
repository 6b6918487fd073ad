"""Document quality by kernel ridge regression on text statistics.

Random Fourier features stand in for a Gaussian kernel over a document's
statistics. Partitions add up their share of the normal equations, so any
number of labelled documents fits a ridge score; isotonic regression on rows
that the fit has not seen turns scores into probabilities.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metroscope.llm.tables import clean_labels, fold, from_texts, read_table
from metroscope.sources.files import store

FEATURES = 384
BANDWIDTH = 4.0
RIDGE = 1e-3
BINS = 512
FOLDS = 5
KEEP_SCORE = 0.3

_UPPER, _LOWER, _DIGIT = range(65, 91), range(97, 123), range(48, 58)
#: Byte values whose shares are statistics: one group each.
BYTE_GROUPS = [list(_UPPER), list(_LOWER), list(_DIGIT), [32], [10], list(range(128, 256)),
               [ord(c) for c in ".,;:"], [ord(c) for c in "!?"], [ord(c) for c in "|"],
               [ord(c) for c in "#$%&*@^~"], [ord(c) for c in "<>{}[]()=/\\"], [ord(c) for c in "-_'\""]]
N_STATISTICS = len(BYTE_GROUPS) + 12


def statistics(text: str | None) -> list[float]:
    """Statistics of the whole text; the same length for every text, null and empty included."""
    data = (text or "").encode("utf-8", "surrogatepass")
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    size = max(1, len(data))
    words = data.split()
    n = max(1, len(words))
    often = Counter(words)
    lines = data.split(b"\n")
    doubled = sum(map(bytes.__eq__, words, words[1:]))
    upper = sum(map(bytes.isupper, words))
    spaced = sum(counts[list(b" \n\t\r")])
    return [*(counts[g].sum() / size for g in BYTE_GROUPS),
            np.log1p(len(data)), np.log1p(len(words)), np.log1p(len(lines)),
            len(often) / n, doubled / n, upper / n,
            max(often.values(), default=0) / n,
            len(often) / n ** 0.8, (len(data) - spaced) / n / 10,
            len(set(lines)) / len(lines), np.log1p(max(map(len, words), default=0)),
            float(np.count_nonzero(counts)) / 64]


def document_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id, x``: the statistics of every row of ``docs(doc_id, text, ...)``."""
    return from_texts(docs, lambda texts: [pa.array([statistics(t) for t in texts], pa.list_(pa.float64()))],
                      "x array<double>")


@dataclass
class KernelRidge:
    """A fitted score: scaling, random features, weights and calibration steps."""
    mean: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray | None = None
    steps: tuple[np.ndarray, np.ndarray] | None = None

    def features(self, x: np.ndarray) -> np.ndarray:
        z = np.clip((x - self.mean) / self.scale, -8, 8)
        waves = np.cos(z @ self.directions + self.phases) * np.sqrt(2 / len(self.phases))
        return np.hstack([waves, z, np.ones((len(z), 1))])

    def raw(self, x: np.ndarray) -> np.ndarray:
        return self.features(x) @ self.weights

    def score(self, x: np.ndarray) -> np.ndarray:
        return np.clip(np.interp(self.raw(x), *self.steps), 0.0, 1.0)


def _summed_equations(rows: DataFrame, model: KernelRidge) -> tuple[np.ndarray, np.ndarray]:
    """Gram matrix and moments over all rows of ``(x, label)``; partitions send only their sums."""
    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = None
        for batch in batches:
            if len(batch):
                z = model.features(np.stack(batch["x"]))
                part = z.T @ np.column_stack([z, batch["label"]])
                total = part if total is None else total + part
        if total is not None:
            yield pd.DataFrame({"row": np.arange(len(total)), "sums": [r.tobytes() for r in total]})

    def add(batch: pd.DataFrame) -> pd.DataFrame:
        total = np.sum([np.frombuffer(s) for s in batch["sums"]], axis=0)
        return pd.DataFrame({"row": [batch["row"][0] // 64], "sums": [total.tobytes()]})

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in partial(batches):
            for at in range(0, len(batch), 64):
                yield pd.DataFrame({"row": [at], "sums": [b"".join(batch["sums"][at:at + 64])]})

    found = (rows.mapInPandas(blocks, "row long, sums binary").groupBy("row")
             .applyInPandas(add, "row long, sums binary").orderBy("row").collect())
    size = len(model.phases) + len(model.mean) + 1
    total = (np.concatenate([np.frombuffer(r["sums"]) for r in found]).reshape(size, size + 1)
             if found else np.zeros((size, size + 1)))
    return total[:, :-1], total[:, -1]


def isotonic(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The closest non-decreasing sequence, by pooling neighbours that fall."""
    pools: list[list[float]] = []
    for value, weight in zip(values, weights):
        pools.append([value, weight, 1])
        while len(pools) > 1 and pools[-2][0] >= pools[-1][0]:
            v, w, n = pools.pop()
            u = pools[-1]
            pools[-1] = [(u[0] * u[1] + v * w) / (u[1] + w), u[1] + w, u[2] + n]
    return np.repeat([p[0] for p in pools], [int(p[2]) for p in pools])


def _calibration(rows: DataFrame, model: KernelRidge) -> tuple[np.ndarray, np.ndarray]:
    """Score positions and probabilities; rows are counted in bins of equal width first."""
    def binned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                at = np.clip(np.floor((model.raw(np.stack(batch["x"])) + 0.5) * BINS / 2), 0, BINS - 1)
                yield pd.DataFrame({"bin": at.astype(int), "label": batch["label"]})
    bins = (rows.mapInPandas(binned, "bin long, label double").groupBy("bin")
            .agg(F.sum("label").alias("ones"), F.count("*").alias("many")).orderBy("bin").toPandas())
    if not len(bins):
        return np.array([0.0, 1.0]), np.array([0.0, 1.0])
    many = bins["many"].to_numpy(float)
    fitted = isotonic(bins["ones"].to_numpy(float) / many, many)
    slope = 1e-3 * np.arange(len(fitted)) / len(fitted)  # keeps the order inside a pool
    return (bins["bin"].to_numpy() + 0.5) * 2 / BINS - 0.5, fitted * 0.999 + slope


def fit_quality(rows: DataFrame, seed: int = 11) -> KernelRidge:
    """Fit on ``rows(x, label, calibrate)``: flagged rows calibrate, all others fit the weights.

    Without any labelled row every document scores 0.5.
    """
    columns = [F.struct(F.avg(F.get("x", F.lit(i))).alias("m"), F.stddev_pop(F.get("x", F.lit(i))).alias("s"))
               .alias(f"c{i}") for i in range(N_STATISTICS)]
    moments = rows.agg(*columns).first()
    draw = np.random.default_rng(seed)
    model = KernelRidge(np.array([c["m"] or 0.0 for c in moments]),
                        np.array([max(c["s"] or 0.0, 1e-6) for c in moments]),
                        draw.normal(size=(N_STATISTICS, FEATURES)) / BANDWIDTH,
                        draw.uniform(0, 2 * np.pi, FEATURES))
    gram, moment = _summed_equations(rows.where("not calibrate").select("x", "label"), model)
    many = gram[-1, -1]
    if not many:
        model.weights, model.steps = np.zeros(len(gram)), (np.array([0.0, 1.0]), np.array([0.5, 0.5]))
        return model
    model.weights = np.linalg.solve(gram + RIDGE * many * np.eye(len(gram)), moment)
    model.steps = _calibration(rows.where("calibrate").select("x", "label"), model)
    return model


def _fit_measured(measured: DataFrame, labels: DataFrame, folds: int) -> KernelRidge:
    """Fit on the measured documents that have a label and are not held out (fold 0)."""
    known = (measured.join(clean_labels(labels, "quality"), "doc_id")
             .withColumn("fold", fold(F.col("doc_id"), folds)).where("fold <> 0")
             .select("x", "label", (F.col("fold") == 1).alias("calibrate")))
    return fit_quality(store(known, "quality-labelled"))


def score_quality(docs: DataFrame, labels: DataFrame, folds: int = FOLDS) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every row of ``docs(doc_id, text, ...)``.

    ``labels(doc_id, quality)`` marks good documents with 1. Documents of fold 0
    are held out: their labels are never read. Fold 1 calibrates and the others
    fit. Only the text decides a score. Null and empty texts get the score of an
    empty text; repeated rows are scored alike; an empty table gives no rows.
    """
    measured = store(document_statistics(docs), "quality-statistics")
    model = _fit_measured(measured, labels, folds)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column(1).flatten().to_numpy().reshape(-1, N_STATISTICS)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.score(x))], ["doc_id", "score"])
    return (measured.mapInArrow(run, measured.select("doc_id", F.lit(0.0).alias("score")).schema)
            .select("doc_id", (fold(F.col("doc_id"), folds) == 0).alias("held_out"), "score",
                    (F.col("score") >= KEEP_SCORE).cast("int").alias("predicted")))


def keep_good_documents(docs: DataFrame, labels: DataFrame, least: float = KEEP_SCORE,
                        folds: int = FOLDS) -> DataFrame:
    """The rows of ``docs`` whose text scores at least ``least``, with all their columns unchanged.

    Texts are measured once; the measured rows are stored for the fit and the filter.
    """
    whole = docs.select(F.struct("*").alias("document"))
    schema = whole.select("document", F.array().cast("array<double>").alias("x")).schema

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1024):
                rows = batch.column(0).slice(start, 1024)
                x = [statistics(t) for t in rows.field("text").to_pylist()]
                yield pa.RecordBatch.from_arrays([rows, pa.array(x, pa.list_(pa.float64()))], ["document", "x"])
    measured = store(whole.mapInArrow(measure, schema), "quality-measured")
    model = _fit_measured(measured.select("document.doc_id", "x"), labels, folds)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column(1).flatten().to_numpy().reshape(-1, N_STATISTICS)
            yield batch.filter(pa.array(model.score(x) >= least))
    return measured.mapInArrow(keep, schema).select("document.*")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document."""
    return score_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
