"""Hard negatives for contrastive training: close vectors of another label.

Scores are exact inner products of integer vectors. Several candidates are packed
into one wide integer per component, each shifted to be positive and in a field of
its own; one product with an anchor's component then serves them all, and the
fields of the summed products hold the separate scores. The wide integers stay
below 2^53, which doubles hold exactly, so a fast matrix product multiplies them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metroscope.llm.integers import as_matrix, integer_vectors
from metroscope.sources.files import store

POSITIVES = 5
NEGATIVES = 10
#: A negative's score lies between these percentages of the positive's.
LEAST_PERCENT, MOST_PERCENT = 30, 90
#: Vector components that one task holds at a time, and scores that it computes at once.
BLOCK_CELLS = 1 << 23
SCORES = 1 << 21
#: Bits of an integer that a double holds exactly.
EXACT_BITS = 53


class PackedVectors:
    """Integer vectors packed for exact inner products with many anchors."""

    def __init__(self, x: np.ndarray, largest_anchor: int):
        self.many, self.size = x.shape
        self.shift, self.anchor_shift = int(-x.min()), largest_anchor
        lifted = x + self.shift
        self.bits = int(int(lifted.max()) * 2 * largest_anchor * self.size).bit_length()
        self.fields = max(1, EXACT_BITS // max(1, self.bits))
        self.sums = lifted.sum(axis=1)
        lifted = np.pad(lifted, ((0, -self.many % self.fields), (0, 0)))
        packed = sum(lifted[f::self.fields] << (f * self.bits) for f in range(self.fields))
        self.packed = packed.astype(float if self.bits <= EXACT_BITS else np.int64).T

    def scores(self, anchors: np.ndarray) -> np.ndarray:
        """Inner products of every anchor (rows) with every vector (columns)."""
        wide = ((anchors + self.anchor_shift).astype(self.packed.dtype) @ self.packed).astype(np.int64)
        mask = (1 << self.bits) - 1
        fields = np.stack([(wide >> (f * self.bits)) & mask for f in range(self.fields)], axis=2)
        lifted = fields.reshape(len(anchors), -1)[:, :self.many]
        return lifted - self.anchor_shift * self.sums - self.shift * anchors.sum(axis=1, keepdims=True)


def _best(scores: np.ndarray, rows: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` of ``rows`` with the highest scores, ties to the smaller row."""
    found = scores[rows]
    if len(found) > k:
        near = found >= np.partition(found, len(found) - k)[len(found) - k]
        rows, found = rows[near], found[near]
    return rows[np.argsort(-found, kind="stable")[:k]]


Chosen = Iterator[tuple[int, np.ndarray]]  # a positive's place in the anchor's list, and rows of the block


def _against_all(vectors: DataFrame, anchors: DataFrame, blocks: int, largest: int,
                 choose: Callable[..., Chosen]) -> DataFrame:
    """What ``choose`` picks for every anchor from every block of vectors.

    Each block of vectors is packed once, and the anchors stream past it, so memory
    holds one block and one batch of anchors whatever the size of either table.
    """
    mine = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")
    every = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    none = F.array().cast("array<long>")
    sides = (vectors.select(mine.alias("block"), F.lit(0).alias("side"), "vec_id", "label", "x", none.alias("positives"))
             .union(anchors.select(every, F.lit(1), "vec_id", "label", "x", "positives")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered, packed, at = [], None, None
        for batch in batches:
            keys = batch.column(0).to_numpy() * 2 + batch.column(1).to_numpy()
            bounds = [0, *(np.flatnonzero(np.diff(keys)) + 1).tolist(), len(keys)]
            for start, end in zip(bounds, bounds[1:]):
                if start == end:
                    continue
                part, (block, side) = batch.slice(start, end - start), divmod(int(keys[start]), 2)
                if block != at:
                    gathered, packed, at = [], None, block
                ids, labels, x = part.column(2).to_numpy(), part.column(3).to_numpy(), as_matrix(part.column(4))
                if side == 0:
                    gathered.append((ids, labels, x.astype(np.int32)))
                    continue
                if packed is None:
                    if not gathered:
                        continue
                    held, held_labels, held_x = (np.concatenate(c) for c in zip(*gathered))
                    order = np.argsort(held, kind="stable")
                    held, held_labels = held[order], held_labels[order]
                    packed, gathered = PackedVectors(held_x[order].astype(np.int64), largest), []
                positives = part.column(5).to_pylist()
                step = max(1, SCORES // len(held))
                for first in range(0, len(ids), step):
                    scores = packed.scores(x[first:first + step])
                    out = [(ids[i], place, held[rows], scores[i - first][rows])
                           for i in range(first, min(first + step, len(ids)))
                           for place, rows in choose(scores[i - first], held_labels == labels[i], held != ids[i],
                                                     positives[i]) if len(rows)]
                    if out:
                        counts = [len(o[2]) for o in out]
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(np.repeat([o[0] for o in out], counts)),
                             pa.array(np.repeat([o[1] for o in out], counts).astype(np.int32)),
                             pa.array(np.concatenate([o[2] for o in out])),
                             pa.array(np.concatenate([o[3] for o in out]))],
                            ["anchor_id", "place", "vec_id", "score"])
    return (sides.repartition(blocks, "block").sortWithinPartitions("block", "side")
            .mapInArrow(run, "anchor_id long, place int, vec_id long, score long"))


def _top(found: DataFrame, keys: list[str], k: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_hard_negatives(vectors: DataFrame, anchor_step: int = 100, positives: int = POSITIVES,
                        negatives: int = NEGATIVES, percent: tuple[int, int] = (LEAST_PERCENT, MOST_PERCENT),
                        block_cells: int = BLOCK_CELLS) -> DataFrame:
    """Hard negatives of every anchor in ``vectors(vec_id, embedding, label, ...)``, labels being integers.

    Anchors are the rows whose ``vec_id`` is divisible by ``anchor_step``; they are
    compared with all rows. An anchor's positives are its ``positives`` best other
    rows of the same label. For each, the best ``negatives`` rows of other labels
    whose score lies within ``percent`` of the positive's are returned, one a row:
    ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.
    Higher scores come first, ties by smaller id; fewer rows are returned where
    there are no more. Rows with a null id, label or vector, or a component that is
    null, not finite or huge take no part. Of rows with one id the smallest counts.
    """
    spark = vectors.sparkSession
    rows = integer_vectors(vectors.where("vec_id is not null and label is not null"),
                           [F.col("vec_id").cast("long"), F.col("label").cast("long")])
    base = store(rows.groupBy("vec_id").agg(F.min(F.struct("label", "x")).alias("row")).select("vec_id", "row.*"),
                 "integer-vectors")
    size = base.agg(F.count("*").alias("rows"), F.max(F.size("x")).alias("length"),
                    F.max(F.greatest(F.array_max("x"), -F.array_min("x"))).alias("largest")).first()
    blocks = max(4 * spark.sparkContext.defaultParallelism, -(-size["rows"] * (size["length"] or 0) // block_cells))
    largest = max(1, size["largest"] or 0)
    anchors = base.where(F.col("vec_id") % anchor_step == 0)

    def same_label(scores, alike, others, _) -> Chosen:
        yield 0, _best(scores, np.flatnonzero(alike & others), positives)
    found = _against_all(base, anchors.withColumn("positives", F.array().cast("array<long>")), blocks, largest, same_label)
    close = store(_top(found, ["anchor_id"], positives), "positives")
    lists = close.groupBy("anchor_id").agg(F.array_sort(F.collect_list(F.struct("rank", "score"))).alias("ranked"))
    asked = anchors.join(lists, anchors["vec_id"] == lists["anchor_id"]).select(
        "vec_id", "label", "x", F.col("ranked.score").alias("positives"))

    def within_percent(scores, alike, _, wanted) -> Chosen:
        others = np.flatnonzero(~alike)
        values = scores[others] * 100
        for place, score in enumerate(wanted):
            fits = (values >= percent[0] * score) & (values <= percent[1] * score)
            yield place + 1, _best(scores, others[fits], negatives)
    hard = _top(_against_all(base, asked, blocks, largest, within_percent), ["anchor_id", "place"], negatives)
    pairs = close.select("anchor_id", F.col("rank").alias("place"), F.col("vec_id").alias("positive_id"),
                         F.col("score").alias("positive_score"))
    return hard.join(pairs, ["anchor_id", "place"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
