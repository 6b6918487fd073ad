"""Searching vectors: an inverted multi-index, and exact Hamming search over binary codes."""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator
from itertools import combinations
from typing import Any

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metroscope.llm.tables import read_table
from metroscope.sources.files import store

#: Centroids for each vector half, and the most vectors that they are learned from.
CENTROIDS = 24
SAMPLE = 20_000
#: Share of all vectors that a query's cells hold before it stops looking.
SEARCH_SHARE = 0.6
NEIGHBOURS = 10
#: Vectors of one cell that are compared in one task.
BLOCK_ROWS = 4_096
#: Segments of a 64-bit code, and codes that a search table holds.
SEGMENTS = 4
TABLE_CODES = 1 << 20


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id, embedding`` of the vectors that can be compared.

    Null ids, null, empty and zero vectors, and those with null or non-finite
    components take no part, nor do vectors of another than the most common length.
    """
    x = F.col("embedding")
    fine = (vectors.select("vec_id", x.cast("array<double>").alias("embedding"))
            .where(F.col("vec_id").isNotNull() & x.isNotNull()
                   & F.forall(x, lambda v: F.coalesce(F.abs(v) < float("inf"), F.lit(False)) & ~F.isnan(v))
                   & F.exists(x, lambda v: v != 0)))
    common = (fine.groupBy(F.size("embedding").alias("n")).count()
              .orderBy(F.col("count").desc(), "n").limit(1).first())
    return fine.where(F.size("embedding") == (common["n"] if common else 0))


def _centroids(points: np.ndarray, many: int, seed: int = 5, rounds: int = 12) -> np.ndarray:
    draw = np.random.default_rng(seed)
    centres = points[draw.permutation(len(points))[:many]].copy()
    for _ in range(rounds):
        nearest = _squared(points, centres).argmin(axis=1)
        counts = np.bincount(nearest, minlength=len(centres))
        sums = np.stack([np.bincount(nearest, weights=column, minlength=len(centres)) for column in points.T], 1)
        centres[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return centres


def _squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum(0, (a * a).sum(1)[:, None] - 2 * a @ b.T + (b * b).sum(1)[None])


def nearest_cells(first: np.ndarray, second: np.ndarray, sizes: np.ndarray, enough: int) -> list[int]:
    """Cells by rising sum of their halves' distances until they hold ``enough`` vectors.

    A heap holds the next centroid pairs: a pair follows its neighbours with one
    nearer half, so sums come out in order and few pairs are ever looked at.
    """
    a, b = np.argsort(first, kind="stable"), np.argsort(second, kind="stable")
    heap, seen, found, held = [(first[a[0]] + second[b[0]], 0, 0)], {(0, 0)}, [], 0
    while heap and held < enough:
        _, i, j = heapq.heappop(heap)
        cell = int(a[i]) * len(b) + int(b[j])
        if sizes[cell]:
            found.append(cell)
            held += int(sizes[cell])
        for i, j in ((i + 1, j), (i, j + 1)):
            if i < len(a) and j < len(b) and (i, j) not in seen:
                seen.add((i, j))
                heapq.heappush(heap, (first[a[i]] + second[b[j]], i, j))
    return found


def _answer(asked: DataFrame, held: DataFrame, keys: list[str], prepare: Callable[[pd.DataFrame], Any],
            answer: Callable[[Any, pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """``answer`` for all rows of ``asked`` from the rows of ``held`` with equal ``keys``.

    Both have the columns ``vec_id, value`` beside the keys. The rows held under a key
    are prepared once and the rows asked stream past them, so memory holds one group of
    the former and one batch of the latter.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        at, gathered, ready = None, [], None
        for batch in batches:
            marks = batch[[*keys, "asks"]].to_numpy()
            starts = np.flatnonzero(np.append(True, (marks[1:] != marks[:-1]).any(axis=1))) if len(batch) else []
            for start, end in zip(starts, [*starts[1:], len(batch)]):
                part, key = batch.iloc[start:end], tuple(marks[start, :-1])
                if key != at:
                    at, gathered, ready = key, [], None
                if not marks[start, -1]:
                    gathered.append(part)
                    continue
                if gathered:
                    ready, gathered = prepare(pd.concat(gathered)), []
                if ready is not None:
                    yield answer(ready, part)
    side = lambda rows, asks: rows.select(*keys, F.lit(asks).alias("asks"), "vec_id", "value")
    return (side(held, 0).union(side(asked, 1)).repartition(*keys).sortWithinPartitions(*keys, "asks")
            .mapInPandas(run, schema))


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = NEIGHBOURS,
                    centroids: int = CENTROIDS, share: float = SEARCH_SHARE) -> DataFrame:
    """The ``k`` nearest ``vectors`` found for each of ``queries``, both ``(vec_id, embedding)``.

    Returns ``query_id, rank, vec_id, score``; score is the Euclidean distance of
    the original vectors, ties go to the smaller vec_id, and a query is never its
    own neighbour. Both halves of all vectors are quantised apart; a query visits
    centroid pairs by summed distance and reranks what they hold. Centroids are
    learned from at most SAMPLE vectors, but every vector is indexed. Large cells
    are compared in blocks by several tasks, and nothing in them is skipped. Queries
    are sent to the blocks they visit; each vector is sent once.
    """
    spark = vectors.sparkSession
    base = store(usable_vectors(vectors), "vectors")
    wanted = store(usable_vectors(queries).dropDuplicates(["vec_id"]), "vector-queries")
    empty = spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    sample = base.orderBy(F.xxhash64(F.lit(1), "vec_id"), "vec_id").limit(SAMPLE).toPandas()
    if not len(sample):
        return empty
    points = np.stack(sample["embedding"])
    half = points.shape[1] // 2
    books = (_centroids(points[:, :half], centroids), _centroids(points[:, half:], centroids, seed=6))
    split = lambda x: (_squared(x[:, :half], books[0]), _squared(x[:, half:], books[1]))

    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                a, b = split(np.stack(batch["embedding"]))
                yield batch.assign(cell=a.argmin(1) * b.shape[1] + b.argmin(1))
    indexed = store(base.mapInPandas(index, "vec_id long, embedding array<double>, cell int"), "vector-index")
    counted = indexed.groupBy("cell").count().toPandas()
    sizes = np.zeros(len(books[0]) * len(books[1]), np.int64)
    sizes[counted["cell"]] = counted["count"]
    enough = int(np.ceil(share * sizes.sum())) + k
    blocks = np.maximum(1, -(-sizes // BLOCK_ROWS))

    def probe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 64):
                part = batch.iloc[at:at + 64]
                cells = [nearest_cells(a, b, sizes, enough) for a, b in zip(*split(np.stack(part["embedding"])))]
                rows = np.repeat(np.arange(len(part)), [blocks[c].sum() for c in cells])
                places = [(c, n) for found in cells for c in found for n in range(blocks[c])]
                yield pd.DataFrame({"vec_id": part["vec_id"].to_numpy()[rows],
                                    "value": part["embedding"].to_numpy()[rows],
                                    "cell": [c for c, _ in places], "block": [n for _, n in places]})
    probes = wanted.mapInPandas(probe, "vec_id long, value array<double>, cell int, block int")
    block = F.pmod(F.xxhash64("vec_id"), F.element_at(F.array(*[F.lit(int(n)) for n in blocks]),
                                                      F.col("cell") + 1)).cast("int")

    def ordered(held: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
        held = held.sort_values("vec_id")
        return held["vec_id"].to_numpy(), np.stack(held["value"])

    def rerank(held: tuple[np.ndarray, np.ndarray], asked: pd.DataFrame) -> pd.DataFrame:
        (ids, x), out = held, []
        for query_id, query in zip(asked["vec_id"], asked["value"]):
            scores = np.sqrt(((x - query) ** 2).sum(axis=1))
            scores[ids == query_id] = np.inf
            best = np.argsort(scores, kind="stable")[:k]
            out += [(query_id, i, s) for i, s in zip(ids[best], scores[best]) if s < np.inf]
        return pd.DataFrame(out, columns=["query_id", "vec_id", "score"])
    found = _answer(probes, indexed.select("vec_id", F.col("embedding").alias("value"), "cell", block.alias("block")),
                    ["cell", "block"], ordered, rerank, "query_id long, vec_id long, score double")
    return _best(found, "score", k)


def _best(found: DataFrame, measure: str, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(measure, "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", measure))


def sign_codes(vectors: DataFrame) -> DataFrame:
    """``vec_id, code``: 64 signs of a vector, set where positive.

    Longer vectors are folded: every 64th component adds up to one sign, so all have a part.
    """
    x = F.col("embedding")
    folded = F.aggregate(F.sequence(F.lit(1), F.floor((F.size(x) - 1) / 64).cast("int")), F.slice(x, 1, 64),
                         lambda sums, k: F.zip_with(sums, F.slice(x, k * 64 + 1, 64),
                                                    lambda a, b: a + F.coalesce(b, F.lit(0.0))))
    bits = F.aggregate(F.when(F.size(x) > 64, folded).otherwise(x), F.lit(0).cast("long"),
                       lambda code, v: F.shiftleft(code, 1).bitwiseOR((v > 0).cast("long")))
    return usable_vectors(vectors).select("vec_id", bits.alias("code"))


class SegmentTables:
    """Codes sorted by each of their segments, for lookups at a growing radius."""

    def __init__(self, codes: np.ndarray):
        self.codes, self.bits = codes, 64 // SEGMENTS
        self.order, self.bounds = [], []
        for i in range(SEGMENTS):
            part = self.segment(codes, i)
            self.order.append(np.argsort(part, kind="stable"))
            self.bounds.append(np.concatenate(([0], np.cumsum(np.bincount(part, minlength=1 << self.bits)))))
        self.masks: list[np.ndarray] = []

    def segment(self, codes: np.ndarray, i: int) -> np.ndarray:
        return ((codes >> np.uint64(i * self.bits)) & np.uint64((1 << self.bits) - 1)).astype(np.int64)

    def mask(self, radius: int) -> np.ndarray:
        """All segment values with ``radius`` bits set."""
        while len(self.masks) <= radius:
            places = combinations(range(self.bits), len(self.masks))
            self.masks.append(np.array([sum(1 << p for p in x) for x in places], dtype=np.int64))
        return self.masks[radius]

    def nearest(self, query: np.uint64, counts: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Rows within the distance of the k-th nearest code, and their distances.

        ``counts`` says how many results a row stands for. After radius r is done in
        the first j segments, every code within SEGMENTS * r + j - 1 bits was seen: a
        code further off in all segments differs in more. The search ends as soon
        as that covers the k-th verified distance.
        """
        distances = np.full(len(self.codes), 255, np.uint8)
        within = np.zeros(65, np.int64)
        for radius in range(self.bits + 1):
            for i in range(SEGMENTS):
                values = self.mask(radius) ^ self.segment(query, i)
                starts, ends = self.bounds[i][values], self.bounds[i][values + 1]
                sizes = ends - starts
                at = np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)
                rows = self.order[i][at]
                rows = rows[distances[rows] == 255]
                distances[rows] = np.bitwise_count(self.codes[rows] ^ query)
                within += np.bincount(distances[rows], weights=counts[rows], minlength=65).astype(np.int64)
                covered = min(64, SEGMENTS * radius + i)
                if within[:covered + 1].sum() >= k:
                    found = np.flatnonzero(distances <= covered)
                    return found, distances[found]
        found = np.flatnonzero(distances <= 64)
        return found, distances[found]


def nearest_codes(codes: DataFrame, queries: DataFrame, k: int = NEIGHBOURS,
                  table_codes: int = TABLE_CODES) -> DataFrame:
    """The exact ``k`` nearest of ``codes`` for each of ``queries``, both ``(vec_id, code)``.

    Returns ``query_id, rank, vec_id, distance`` in differing bits, ties to the
    smaller vec_id; a query is never its own neighbour. Codes go into tables of
    about ``table_codes`` rows; every query is answered from every table, and the
    best of all tables stay. While there are fewer tables than tasks can run, each
    table is built in several tasks for a part of the queries. With fewer codes than ``k`` all
    are returned. Null codes take no part; an empty table gives no rows.
    """
    codes = store(codes.where("vec_id is not null and code is not null").dropDuplicates(["vec_id"]), "codes")
    queries = store(queries.where("vec_id is not null and code is not null").dropDuplicates(["vec_id"]), "code-queries")
    tables = max(1, -(-codes.count() // table_codes))
    parts = max(1, 4 * codes.sparkSession.sparkContext.defaultParallelism // tables)
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    part = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")

    def build(held: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray, SegmentTables]:
        held = held.sort_values(["value", "vec_id"])
        ids, all_codes = held["vec_id"].to_numpy(), held["value"].to_numpy().view(np.uint64)
        heads = np.flatnonzero(np.concatenate(([True], all_codes[1:] != all_codes[:-1])))
        return ids, heads, np.diff(heads, append=len(ids)), SegmentTables(all_codes[heads])

    def search(table: tuple[np.ndarray, np.ndarray, np.ndarray, SegmentTables], asked: pd.DataFrame) -> pd.DataFrame:
        (ids, heads, counts, segments), out = table, []
        for query_id, code in zip(asked["vec_id"], asked["value"].to_numpy().view(np.uint64)):
            rows, distances = segments.nearest(code, counts, k + 1)
            # equal codes are sorted by id, so the first k + 1 of each are enough
            found = [(d, i) for r, d in zip(rows.tolist(), distances.tolist())
                     for i in ids[heads[r]:heads[r] + min(counts[r], k + 1)].tolist() if i != query_id]
            out += [(query_id, i, d) for d, i in heapq.nsmallest(k, found)]
        return pd.DataFrame(out, columns=["query_id", "vec_id", "distance"])
    value = F.col("code").alias("value")
    found = _answer(queries.select("vec_id", value, part(parts).alias("part")).withColumn("table", every(tables)),
                    codes.select("vec_id", value, part(tables).alias("table")).withColumn("part", every(parts)),
                    ["table", "part"], build, search, "query_id long, vec_id long, distance int")
    return _best(found, "distance", k)


def embedding_neighbours(spark: SparkSession, data_dir: str, query_step: int = 100) -> DataFrame:
    """Nearest vectors of every embedding whose id is divisible by ``query_step``."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_vectors(vectors, vectors.where(F.col("vec_id") % query_step == 0))


def embedding_code_neighbours(spark: SparkSession, data_dir: str, query_step: int = 20) -> DataFrame:
    """Exact nearest sign codes of every embedding whose id is divisible by ``query_step``."""
    codes = store(sign_codes(read_table(spark, data_dir, "embeddings")), "sign-codes")
    return nearest_codes(codes, codes.where(F.col("vec_id") % query_step == 0))
