"""Toxicity scores learned from confirmed toxic examples and unlabelled text.

No document is taken as confirmed clean. Linear classifiers minimise the
non-negative positive-unlabelled risk: the loss of unlabelled text as negative
is corrected by the share of toxic documents expected in it, and never counts
below zero. They look at the shares of word stems and further word pieces
that stand out among the examples.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metroscope.llm.tables import clean_labels, fold, from_texts, read_table
from metroscope.sources.files import store

#: Most toxic examples and most unlabelled documents that a fit reads.
MAX_EXAMPLES = 20_000
MAX_UNLABELLED = 20_000
VOCABULARY = 200
CLASSIFIERS = 5
FOLDS, HELD_OUT_FOLD = 4, 2
#: UTF-8 bytes of a lower-case word's stem and of its further pieces, and how far apart those start.
#: Three bytes are one character of scripts without spaces, whose pieces thus are pairs of characters.
STEM_BYTES, PIECE_STEP = 6, 3
FULL_SHARE = 0.01
#: Standard errors by which a stem's mean share among toxic examples must stand out.
MIN_STANDOUT = 3.0
TOXIC_SCORE = 0.3

#: Everything in ASCII but letters separates words.
_SPACES = bytes(i if i >= 128 or chr(i).isalpha() else 32 for i in range(256))


def stem_shares(text: str | None) -> dict[bytes, float]:
    """Share of each word stem in the whole text; FULL_SHARE of all words or more counts as 1.

    Longer words also give the pieces behind their stem, marked with "+", so no character is left out.
    """
    words = (text or "").lower().encode("utf-8", "surrogatepass").translate(_SPACES).split()
    full = max(1.0, FULL_SHARE * len(words))
    counts = Counter([w[:STEM_BYTES] for w in words])
    counts.update([b"+" + w[i:i + STEM_BYTES] for w in words if len(w) > STEM_BYTES
                   for i in range(PIECE_STEP, len(w) - STEM_BYTES + PIECE_STEP, PIECE_STEP)])
    return {stem: min(1.0, n / full) for stem, n in counts.items()}


def _sample(docs: DataFrame, labels: DataFrame) -> tuple[DataFrame, float]:
    """Stem shares of toxic examples and of unlabelled documents, and the expected toxic share."""
    known = (clean_labels(labels, "toxic").where(fold(F.col("doc_id"), FOLDS) != HELD_OUT_FOLD))
    prior = known.agg(F.avg("label")).first()[0]
    order = F.xxhash64(F.lit(3), "doc_id")
    toxic = known.where("label = 1").orderBy(order).limit(MAX_EXAMPLES).select("doc_id", F.lit(1).alias("toxic"))
    plain = (docs.where("doc_id is not null").select("doc_id")
             .where(fold(F.col("doc_id"), FOLDS) != HELD_OUT_FOLD)
             .orderBy(order).limit(MAX_UNLABELLED).select("doc_id", F.lit(0).alias("toxic")))
    chosen = store(toxic.union(plain), "toxicity-sample")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            shares = [sorted(stem_shares(t).items()) for t in batch["text"]]
            yield pd.DataFrame({"toxic": batch["toxic"], "stems": [[k for k, _ in x] for x in shares],
                                "shares": [[v for _, v in x] for x in shares]})
    # the sample has at most MAX_EXAMPLES + MAX_UNLABELLED rows of two numbers
    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("toxic", "text")
            .mapInPandas(run, "toxic int, stems array<binary>, shares array<float>"))
    return store(rows, "toxicity-words"), float(prior or 0.0)


def _vocabulary(sample: DataFrame) -> list[bytes]:
    """Stems whose mean share among toxic examples stands out most from unlabelled text."""
    sizes = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    p, u = max(1, sizes.get(1, 0)), max(1, sizes.get(0, 0))
    stems = (sample.select("toxic", F.explode(F.arrays_zip("stems", "shares")).alias("x"))
             .select("toxic", F.col("x.stems").alias("stem"), F.col("x.shares").alias("share"))
             .groupBy("stem").agg(F.sum("toxic").alias("examples"),
                                  F.sum(F.col("toxic") * F.col("share")).alias("p"),
                                  F.sum((1 - F.col("toxic")) * F.col("share")).alias("u"),
                                  F.sum(F.col("share") * F.col("share")).alias("squares")))
    spread = F.sqrt((F.col("squares") + 1) / (p + u) * (1 / p + 1 / u))
    return [bytes(r["stem"]) for r in
            (stems.withColumn("standout", (F.col("p") / p - F.col("u") / u) / spread)
             .where((F.col("examples") >= 3) & (F.col("standout") >= MIN_STANDOUT))
             .orderBy(F.col("standout").desc(), "stem").limit(VOCABULARY).collect())]


def fit_positive_unlabelled(positive: np.ndarray, unlabelled: np.ndarray, prior: float,
                            seed: int = 0, steps: int = 600, rate: float = 0.05,
                            penalty: float = 2e-3) -> np.ndarray:
    """Weights (bias last) of a logistic classifier under the non-negative risk.

    The risk is ``prior * loss(positive, +1) + max(0, loss(unlabelled, -1) -
    prior * loss(positive, -1))``. Where the second part falls below zero, a step
    goes back up on it, so that the classifier can't overfit by calling
    unlabelled examples negative that look toxic.
    """
    draw = np.random.default_rng(seed)
    weights = np.zeros(positive.shape[1] + 1)
    weights[-1] = np.log(prior / (1 - prior))
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    pad = lambda x: np.hstack([x, np.ones((len(x), 1), x.dtype)])
    positive, unlabelled = pad(positive), pad(unlabelled)
    for step in range(1, steps + 1):
        p = positive[draw.integers(len(positive), size=min(len(positive), 1024))]
        u = unlabelled[draw.integers(len(unlabelled), size=min(len(unlabelled), 4096))]
        gp, gu = p @ weights, u @ weights
        rest = np.logaddexp(0, gu).mean() - prior * np.logaddexp(0, gp).mean()
        sp, su = 1 / (1 + np.exp(-gp)), 1 / (1 + np.exp(-gu))
        as_negative = u.T @ su / len(u) - prior * (p.T @ sp) / len(p)
        gradient = prior * (p.T @ (sp - 1)) / len(p) + as_negative if rest >= 0 else -as_negative
        gradient[:-1] += penalty * weights[:-1]
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient ** 2
        weights -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return weights


def _features(shares: list[dict[bytes, float]], place: dict[bytes, int]) -> np.ndarray:
    x = np.zeros((len(shares), len(place)), dtype=np.float32)
    for i, found in enumerate(shares):
        for stem in place.keys() & found.keys():
            x[i, place[stem]] = found[stem]
    return x


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> tuple[dict[bytes, int], np.ndarray]:
    """Stem positions and one column of weights per classifier, each from its own unlabelled part."""
    sample, prior = _sample(docs, labels)
    place = {stem: i for i, stem in enumerate(_vocabulary(sample))} if prior else {}
    prior = min(max(prior, 1e-3), 0.999)
    if not place:
        return {}, np.full((1, 1), np.log(prior / (1 - prior)))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x = _features([dict(zip(map(bytes, k), v)) for k, v in zip(batch["stems"], batch["shares"])], place)
            yield pd.DataFrame({"toxic": batch["toxic"], "x": [row.tobytes() for row in x]})
    rows = sample.mapInPandas(run, "toxic int, x binary").orderBy("toxic", "x").toPandas()
    x = np.frombuffer(b"".join(rows["x"]), dtype=np.float32).reshape(len(rows), len(place))
    toxic = rows["toxic"].to_numpy() == 1
    plain = x[~toxic] if (~toxic).any() else x
    parts = [plain[i::CLASSIFIERS] if len(plain) >= 1000 * CLASSIFIERS else plain for i in range(CLASSIFIERS)]
    return place, np.column_stack([fit_positive_unlabelled(x[toxic], part, prior, seed=i)
                                   for i, part in enumerate(parts)])


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every row of ``docs(doc_id, text, ...)``.

    ``labels(doc_id, toxic)`` marks toxic documents with 1. Labels of the held-out
    fold are never read, and no other label than the toxic ones trains; the rest
    only give the expected toxic share. Only the text decides a score. Null and
    empty texts get the score of a text without any known stem; repeated rows
    are scored alike; an empty table gives no rows.
    """
    place, weights = fit_toxicity(docs, labels)

    def scores(texts: list[str | None]) -> list[pa.Array]:
        odds = _features([stem_shares(t) for t in texts], place) @ weights[:-1] + weights[-1]
        return [pa.array((1 / (1 + np.exp(-odds))).mean(axis=1))]
    return (from_texts(docs, scores, "score double")
            .select("doc_id", (fold(F.col("doc_id"), FOLDS) == HELD_OUT_FOLD).alias("held_out"), "score",
                    (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted")))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document."""
    return score_toxicity(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
