"""Near-duplicate documents by SimHash fingerprints, found through Golay-code keys.

A 64-bit fingerprint is cut into segments of 23, 23 and 18 bits. If two
fingerprints differ in at most three bits, then either one segment is equal and
another differs in at most one bit, or each segment differs in exactly one bit
and so has an equal half. The first case is found with the perfect (23, 12)
Golay code: every word is decoded to the indices of the codewords near it,
chosen so that any two words one bit apart share an index. An equal segment
joined with such an index, or three equal halves, make the lookup keys. Every
pair within the distance meets under some key, and all candidates are verified.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, permutations, product

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metroscope.llm.components import component_labels
from metroscope.llm.tables import from_texts, read_table
from metroscope.sources.files import store

#: Generator polynomial x^11 + x^9 + x^7 + x^6 + x^5 + x + 1 of the Golay code.
GOLAY_POLYNOMIAL = 0b101011100011
#: (first bit, length) of the fingerprint segments.
SEGMENTS = ((0, 23), (23, 23), (46, 18))
MAX_DISTANCE = 3
HASH_SEED = 42


def _bit_syndromes() -> np.ndarray:
    """Remainder of x^i modulo the generator polynomial for the 23 bit positions."""
    out, value = [], 1
    for _ in range(23):
        out.append(value)
        value <<= 1
        if value >> 11:
            value ^= GOLAY_POLYNOMIAL
    return np.array(out, dtype=np.int64)


def _error_table(bits: np.ndarray) -> np.ndarray:
    """Per syndrome the error patterns leading to nearby codewords, padded with -1.

    Patterns of weight 0 to 3 give the one nearest codeword. Words at distance 3
    also get the five codewords at distance 4: flipping one bit of such a word
    can only lead to one of those six.
    """
    table = np.full((2048, 6), -1, dtype=np.int64)
    filled = np.zeros(2048, dtype=int)
    for weight in range(5):
        for places in combinations(range(23), weight):
            syndrome = int(np.bitwise_xor.reduce(bits[list(places)])) if places else 0
            table[syndrome, filled[syndrome]] = sum(1 << p for p in places)
            filled[syndrome] += 1
    return table


_BITS = _bit_syndromes()
_ERRORS = _error_table(_BITS)


def golay_indices(words: np.ndarray) -> np.ndarray:
    """Indices (12 bits) of the codewords near each 23-bit word; shape (n, 6), -1 where fewer."""
    words = words.astype(np.int64)
    syndromes = np.zeros(len(words), dtype=np.int64)
    for i, syndrome in enumerate(_BITS):
        syndromes ^= ((words >> i) & 1) * syndrome
    errors = _ERRORS[syndromes]
    return np.where(errors < 0, -1, (words[:, None] ^ errors) >> 11)


def lookup_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and keys of all lookup keys of the given uint64 fingerprints."""
    parts = [((fingerprints >> np.uint64(at)) & np.uint64((1 << n) - 1)).astype(np.int64)
             for at, n in SEGMENTS]
    near = [golay_indices(p) for p in parts]
    rows, keys = [], []
    for tag, (same, other) in enumerate(permutations(range(3), 2)):
        row, column = np.nonzero(near[other] >= 0)
        rows.append(row)
        keys.append((tag << 40) | (parts[same][row] << 12) | near[other][row, column])
    halves = [(p & ((1 << (n // 2)) - 1), p >> (n // 2)) for p, (_, n) in zip(parts, SEGMENTS)]
    for tag, (a, b, c) in enumerate(product((0, 1), repeat=3), start=6):
        rows.append(np.arange(len(fingerprints)))
        keys.append((tag << 40) | (halves[0][a] << 24) | (halves[1][b] << 12) | halves[2][c])
    return np.concatenate(rows), np.concatenate(keys)


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """Unsigned 64-bit SimHash of a text's word shingles; zero if it has no word."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(shingle_words, len(words))
    first, last = starts[:len(words) - width + 1].tolist(), ends[width - 1:].tolist()
    digest, counts = xxhash.xxh64_intdigest, np.zeros(64, dtype=np.int64)
    for at in range(0, len(first), 1 << 16):
        hashes = np.array([digest(joined[a:b], HASH_SEED)
                           for a, b in zip(first[at:at + (1 << 16)], last[at:at + (1 << 16)])],
                          dtype="<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1,
                                bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(first), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id, fp`` with the fingerprint as a signed long, one row per input row."""
    def prints(texts: list[str | None]) -> list[pa.Array]:
        return [pa.array(np.array([fingerprint(t, shingle_words) for t in texts], dtype=np.uint64).view(np.int64))]
    return from_texts(docs, prints, "fp long")


def _expand_keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        fps, ids = batch["fp"].to_numpy(np.int64), batch["doc_id"].to_numpy(np.int64)
        rows, keys = lookup_keys(fps.view(np.uint64))
        yield pd.DataFrame({"key": keys, "fp": fps[rows], "doc_id": ids[rows]})


def _spanning_links(fps: np.ndarray, ids: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Links that join what is within ``distance`` in one bucket, without listing every pair."""
    links, open_rows = [], np.arange(len(fps))
    while len(open_rows) > 1:
        reached, open_rows = [open_rows[0]], open_rows[1:]
        while reached and len(open_rows):
            seed = reached.pop()
            near = np.bitwise_count(fps[open_rows] ^ fps[seed]) <= distance
            if near.any():
                found = open_rows[near]
                links += [(int(ids[seed]), int(i)) for i in ids[found]]
                reached += found.tolist()
                open_rows = open_rows[~near]
    return links


def _bucket_linker(distance: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Rows arrive sorted by key; the last key of a batch waits for the next batch."""
        held: list[np.ndarray] = []
        def links(rows: np.ndarray) -> pd.DataFrame:
            keys, fps, ids = rows[0], rows[1].view(np.uint64), rows[2]
            edges = np.flatnonzero(np.diff(keys)) + 1
            starts, ends = np.concatenate(([0], edges)), np.concatenate((edges, [len(keys)]))
            sizes, found = ends - starts, []
            two = starts[sizes == 2]
            two = two[np.bitwise_count(fps[two] ^ fps[two + 1]) <= distance]
            for a, b in zip(starts[sizes > 2], ends[sizes > 2]):
                order = a + np.argsort(ids[a:b])
                found += _spanning_links(fps[order], ids[order], distance)
            more = np.array(found, dtype=np.int64).reshape(-1, 2)
            return pd.DataFrame({"a": np.concatenate((ids[two], more[:, 0])),
                                 "b": np.concatenate((ids[two + 1], more[:, 1]))})
        for batch in batches:
            if not len(batch):
                continue
            rows = np.ascontiguousarray(batch[["key", "fp", "doc_id"]].to_numpy(np.int64).T)
            last = int(np.searchsorted(rows[0], rows[0][-1]))
            if last == 0 and held and held[-1][0][0] == rows[0][0]:
                held.append(rows)
                continue
            yield links(np.ascontiguousarray(np.concatenate([*held, rows[:, :last]], axis=1))
                        if held or last else np.zeros((3, 0), np.int64))
            held = [rows[:, last:]]
        if held:
            yield links(np.ascontiguousarray(np.concatenate(held, axis=1)))
    return run


def near_duplicates(docs: DataFrame, shingle_words: int = 3,
                    max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``doc_id, fp, component_id`` for every row of ``docs(doc_id, text, ...)``.

    Documents are linked when their fingerprints differ in at most
    ``max_distance`` (0 to 3) bits; component_id is the smallest doc_id
    reachable over links, the row's own included. Equal fingerprints are
    merged before any key is made, so thousands of copies cost as much as one.
    Within a bucket only spanning links leave the task. Null and empty texts
    have fingerprint zero and are linked like any other; repeated rows are
    returned as often as they come; other columns are ignored. An empty table
    gives no rows.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must be 0 to {MAX_DISTANCE}, not {max_distance}")
    prints = store(fingerprints(docs, shingle_words), "fingerprints")
    groups = store(prints.groupBy("fp").agg(F.min("doc_id").alias("doc_id")), "fingerprint-groups")
    links = (groups.where("doc_id is not null").mapInPandas(_expand_keys, "key long, fp long, doc_id long")
             .repartition("key").sortWithinPartitions("key")
             .mapInPandas(_bucket_linker(max_distance), "a long, b long"))
    labels = component_labels(links)
    merged = (groups.join(labels, groups.doc_id == labels.node, "left")
              .select("fp", F.coalesce("component", "doc_id").alias("component_id")))
    return prints.join(merged, "fp").select("doc_id", "fp", "component_id")


def keep_one_per_group(docs: DataFrame, shingle_words: int = 3,
                       max_distance: int = MAX_DISTANCE) -> DataFrame:
    """The documents without near-duplicates: of each group only its smallest doc_id stays.

    Groups are made of texts, not of ids, so different texts under one doc_id
    all stay, as do texts without a doc_id that resemble no other.
    """
    key = ["id", "text_hash"]
    keyed = docs.select(F.struct("*").alias("document"), F.coalesce("doc_id", F.lit((1 << 63) - 1)).alias("id"),
                        F.xxhash64("text").alias("text_hash"))
    groups = near_duplicates(keyed.select(F.col("text_hash").alias("doc_id"), F.col("document.text").alias("text")),
                             shingle_words, max_distance)
    kept = (keyed.groupBy("text_hash").agg(F.min("id").alias("id"))
            .join(groups.select(F.col("doc_id").alias("text_hash"), "component_id").distinct(), "text_hash")
            .groupBy("component_id").agg(F.min(F.struct(*key)).alias("key")).select("key.*"))
    return keyed.join(kept, key, "left_semi").dropDuplicates(key).select("document.*")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = near_duplicates(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
                        "component_id")
