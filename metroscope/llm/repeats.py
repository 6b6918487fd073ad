"""Removing passages that repeat anywhere in a corpus, with an enhanced suffix array.

Two equal strings of ``length`` bytes have the same smallest rolling hash among
the short strings inside them. Texts are therefore cut into stretches: runs of
start positions with the same smallest hash. Equal strings always start in
stretches with the same hash, so only stretches whose hash repeats go on, and
equal stretches are merged and counted. The distinct stretches of each hash are
then searched with a suffix array: neighbours' common prefixes are scanned with
a stack, which yields the tree of common-prefix intervals. An interval whose
occurrences follow different characters is a maximal repeat.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metroscope.llm.tables import read_table
from metroscope.sources.files import store

#: Bytes of a repeated passage, and bytes of the short strings that anchor it.
LENGTH = 200
ANCHOR = 32
#: Size of the filter sent to executors, whatever the size of the corpus.
FILTER_BITS = 1 << 26
#: Most start positions in a stretch; longer ones, as in periodic text, are cut.
MAX_STARTS = 512
#: Distinct stretches under one hash that a task searches together. The strings of
#: larger groups are counted one by one instead, spread over all tasks.
GROUP_LIMIT = 50_000
#: Bytes of stretches that go into one suffix array.
ARRAY_BYTES = 1 << 22


def _rolling(data: np.ndarray, width: int) -> np.ndarray:
    """Hash of the ``width`` bytes from every position; widths need not be powers of two."""
    value, factor, size = data.astype(np.uint64) + np.uint64(1), 0x9E3779B97F4A7C15, 1
    while size * 2 <= width:
        value = value[:-size] * np.uint64(factor) + value[size:]
        factor = factor * factor & 0xFFFFFFFFFFFFFFFF
        size *= 2
    if size < width:  # two overlapping halves settle the rest
        value = (value[:len(value) - (width - size)] * np.uint64(0xC2B2AE3D27D4EB4F)
                 + (value[width - size:] ^ (value[width - size:] >> np.uint64(29))))
    return (value ^ (value >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)


def _sliding(pick: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """``pick`` (minimum or maximum) over every ``width`` neighbours."""
    size = 1
    while size * 2 <= width:
        values = pick(values[:-size], values[size:])
        size *= 2
    return pick(values[:len(values) - (width - size)], values[width - size:]) if size < width else values


def _least_hashes(data: bytes, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the short strings of a text, and the least of them in every ``length`` bytes."""
    if len(data) < length:
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    anchor = min(ANCHOR, length)
    hashes = _rolling(np.frombuffer(data, np.uint8), anchor)
    return hashes, _sliding(np.minimum, hashes, length - anchor + 1)


def anchor_hashes(data: bytes, length: int) -> np.ndarray:
    """The hash of every position that is the least around it; equal ones count each time."""
    hashes, least = _least_hashes(data, length)
    if not len(least):
        return least
    edge = np.zeros(len(hashes) - len(least), np.uint64)
    return hashes[hashes == _sliding(np.maximum, np.concatenate((edge, least, edge)), len(edge) + 1)]


def stretches(data: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Least hash, first and end start position of each stretch of a text."""
    least = _least_hashes(data, length)[1]
    if not len(least):
        return least, np.zeros(0, np.int64), np.zeros(0, np.int64)
    starts = np.concatenate(([0], np.flatnonzero(least[1:] != least[:-1]) + 1))
    sizes = np.diff(starts, append=len(least))
    if sizes.max() > MAX_STARTS:
        pieces = -(-sizes // MAX_STARTS)
        nth = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        starts = np.repeat(starts, pieces) + nth * MAX_STARTS
    return least[starts], starts, np.append(starts[1:], len(least))


def _utf8(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass")


def _repeated_hashes(docs: DataFrame, length: int) -> np.ndarray:
    """A bit filter of fixed size that holds every hash found at more than one position."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [anchor_hashes(_utf8(t), length) for t in batch["text"]]
            yield pd.DataFrame({"least": np.concatenate([np.zeros(0, np.uint64), *found]).view(np.int64)})
    places = F.array(F.col("least").bitwiseAND(F.lit(FILTER_BITS - 1)),
                     F.shiftright("least", 26).bitwiseAND(F.lit(FILTER_BITS - 1)))
    words = (docs.select("text").mapInPandas(run, "least long").groupBy("least").count()
             .where("count > 1").select(F.explode(places).alias("bit"))
             .groupBy(F.shiftright("bit", 6).alias("word"))
             .agg(F.bit_or(F.expr("shiftleft(1L, cast(bit & 63 as int))")).alias("bits")).toArrow())
    table = np.zeros(FILTER_BITS // 64, np.int64)
    table[words["word"].to_numpy()] = words["bits"].to_numpy()
    return table.view(np.uint64)


def _in_filter(table: np.ndarray, least: np.ndarray) -> np.ndarray:
    kept = np.ones(len(least), bool)
    for shift in (0, 26):
        bit = (least >> np.uint64(shift)) & np.uint64(FILTER_BITS - 1)
        kept &= (table[(bit >> np.uint64(6)).astype(np.int64)] >> (bit & np.uint64(63))) & np.uint64(1) == 1
    return kept


def _candidates(docs: DataFrame, length: int) -> DataFrame:
    """``least, same, doc_id, start, body, counts``: stretches that may repeat.

    ``same`` is a hash of the whole stretch. A task sends each distinct body once,
    and flags its first two occurrences, so that copies need not be gathered to
    know that a stretch repeats.
    """
    shared = docs.sparkSession.sparkContext.broadcast(_repeated_hashes(docs, length))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sent: dict[int, int] = {}
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                data = _utf8(text)
                least, starts, ends = stretches(data, length)
                kept = np.flatnonzero(_in_filter(shared.value, least))
                for value, a, b in zip(least[kept].view(np.int64).tolist(), starts[kept].tolist(),
                                       ends[kept].tolist()):
                    body = data[a:b + length - 1]
                    same = xxhash.xxh3_64_intdigest(body) - (1 << 63)
                    times = sent[same] = sent.get(same, 0) + 1
                    rows.append((value, same, doc_id, a, body if times == 1 else None, times <= 2))
                if len(sent) > 1_000_000:
                    sent.clear()
            yield pd.DataFrame(rows, columns=["least", "same", "doc_id", "start", "body", "counts"])
    return store(docs.select("doc_id", "text").mapInPandas(
        run, "least long, same long, doc_id long, start int, body binary, counts boolean"), "repeat-candidates")


def _common_prefix(a: bytes, b: bytes) -> int:
    size = min(len(a), len(b))
    differing = int.from_bytes(a[:size], "big") ^ int.from_bytes(b[:size], "big")
    return size - (differing.bit_length() + 7) // 8


class _Interval:
    """A run of neighbouring suffixes that share their first ``size`` bytes."""
    __slots__ = ("size", "rows", "inner", "lefts")

    def __init__(self, size: int):
        self.size, self.rows, self.inner, self.lefts = size, [], [], set()


def repeat_tree(bodies: list[bytes], length: int) -> list[tuple[int, int | None, int, int, int]]:
    """Maximal repeats of at least ``length`` bytes among ``bodies``, as an interval tree.

    Returns ``group, parent, size, body, offset`` per occurrence. An occurrence
    stands in its longest group; the occurrences of a group are its own and those
    of the groups below it, so the tree holds all of them in linear space. Group
    numbers are hashes of the repeated string; a parent is None at the top.
    """
    buffer = np.frombuffer(b"".join(bodies), np.uint8)
    begins = np.concatenate(([0], np.cumsum([len(b) for b in bodies]))).astype(np.int64)
    counts = np.maximum(0, np.diff(begins) - length + 1)
    if counts.sum() < 2:
        return []
    owner = np.repeat(np.arange(len(bodies)), counts)
    offset = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    hashes = _rolling(buffer, length)[begins[owner] + offset]
    order = np.argsort(hashes, kind="stable")
    heads = np.flatnonzero(np.concatenate(([True], hashes[order][1:] != hashes[order][:-1])))
    many = np.diff(heads, append=len(order))
    string = np.empty(len(order), np.int64)
    string[order] = np.repeat(np.arange(len(heads)), many)
    # a string's set of occurrences, and the set one byte further right, as sums of random numbers
    place = np.random.default_rng(5).integers(1 << 63, size=len(order) + 1, dtype=np.uint64)
    ahead = np.where(np.append(offset[1:], 0) > 0, place[1:], np.uint64(0))
    here = np.add.reduceat(place[:-1][order], heads)[string]
    moved = np.add.reduceat(ahead[order], heads)[string]
    # where one set is the other moved by a byte, the repeat began further left
    fresh = (many[string] > 1) & ((offset == 0) | (here != np.roll(moved, 1)))
    begun = np.zeros(len(heads), bool)
    begun[string[fresh]] = True
    array = sorted((bodies[b][o:], b, o) for b, o in zip(owner[begun[string]].tolist(),
                                                         offset[begun[string]].tolist()))
    out: list[tuple[int, int | None, int, int, int]] = []

    def report(node: _Interval, parent: int | None) -> None:
        """Give out a finished top interval; one that always follows the same byte joins its parent."""
        todo = [(node, parent)]
        while todo:
            node, parent = todo.pop()
            text = None
            if len(node.lefts) > 1 or -1 in node.lefts:
                first = node
                while not first.rows:
                    first = first.inner[0]
                text = xxhash.xxh3_64_intdigest(array[first.rows[0]][0][:node.size]) - (1 << 63)
                out.extend((text, parent, node.size, *array[r][1:]) for r in node.rows)
            todo += [(inner, parent if text is None else text) for inner in node.inner]

    stack: list[_Interval] = []
    for row, (suffix, body, at) in enumerate(array):
        common = _common_prefix(suffix, array[row + 1][0]) if row + 1 < len(array) else 0
        if common >= length and (not stack or common > stack[-1].size):
            stack.append(_Interval(common))
        if not stack:
            continue
        stack[-1].rows.append(row)
        stack[-1].lefts.add(bodies[body][at - 1] if at else -1)
        while stack and stack[-1].size > common:
            done = stack.pop()
            if common >= length and (not stack or stack[-1].size < common):
                stack.append(_Interval(common))
            if stack:
                stack[-1].inner.append(done)
                stack[-1].lefts |= done.lefts
            else:
                report(done, None)
    return out


def _search_groups(length: int):
    columns = ["group", "parent", "size", "least", "same", "offset"]

    def found(rows: pd.DataFrame) -> pd.DataFrame:
        rows = (rows.groupby(["least", "same"], sort=False)
                .agg(many=("body", "size"), body=("body", "first")).reset_index())
        twice = np.repeat(np.arange(len(rows)), np.minimum(2, rows["many"]))  # a merged stretch repeats itself
        bodies = rows["body"].tolist()
        tree = repeat_tree([bytes(bodies[i]) for i in twice], length)
        out = pd.DataFrame(tree, columns=["group", "parent", "size", "body", "offset"])
        at = twice[out["body"].to_numpy(np.int64)]
        return (out.assign(least=rows["least"].to_numpy()[at], same=rows["same"].to_numpy()[at],
                           parent=out["parent"].astype("Int64"))[columns].drop_duplicates())

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Rows arrive sorted by hash; a suffix array takes whole groups up to ARRAY_BYTES."""
        held, size = [], 0
        for batch in batches:
            for at in range(0, len(batch), 4096):
                part = batch.iloc[at:at + 4096]
                held.append(part)
                size += sum(map(len, part["body"].dropna()))
                if size >= ARRAY_BYTES:
                    rows = pd.concat(held, ignore_index=True)
                    last = int(np.searchsorted(rows["least"], rows["least"].iloc[-1]))
                    if last:
                        yield found(rows.iloc[:last])
                        held = [rows.iloc[last:]]
                        size = sum(map(len, held[0]["body"].dropna()))
        if held:
            yield found(pd.concat(held, ignore_index=True))
    return run


def _counted_windows(bodies: DataFrame, length: int) -> DataFrame:
    """Repeats in very large groups: every string of ``length`` bytes is counted on its own."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                strings = _rolling(np.frombuffer(row.body, np.uint8), length).view(np.int64)
                yield pd.DataFrame({"group": strings, "least": row.least, "same": row.same,
                                    "offset": np.arange(len(strings)), "many": row.many})
    windows = bodies.mapInPandas(run, "group long, least long, same long, offset int, many long")
    repeated = windows.groupBy("group").agg(F.sum("many").alias("n")).where("n > 1").select("group")
    return windows.join(repeated, "group").select(
        "group", F.lit(None).cast("long").alias("parent"), F.lit(length).alias("size"), "least", "same", "offset")


def find_repeats(docs: DataFrame, length: int = LENGTH, group_limit: int = GROUP_LIMIT) -> DataFrame:
    """Repeats of at least ``length`` bytes in ``docs(doc_id, text, ...)``, with all occurrences.

    Returns ``group, parent, size, doc_id, start``, in bytes of the UTF-8 text. Each
    row is an occurrence in its longest group; see ``repeat_tree``. Repeats longer
    than a stretch come as overlapping pieces. Matches never cross texts; repeated
    rows count as texts of their own. Null, empty and shorter texts have none.
    """
    candidates = _candidates(docs, length)
    bodies = candidates.where("counts").select("least", "same", "body")
    large = store(candidates.select("least", "same").distinct().groupBy("least").count()
                  .where(F.col("count") > group_limit).select("least"), "repeat-large")
    schema = "group long, parent long, size int, least long, same long, offset int"
    usual = (bodies.join(large, "least", "left_anti").repartition("least").sortWithinPartitions("least")
             .mapInPandas(_search_groups(length), schema))
    counted = (bodies.join(large, "least", "left_semi").groupBy("least", "same")
               .agg(F.count("*").alias("many"), F.max("body").alias("body")))
    found = usual.union(_counted_windows(counted, length))
    return (candidates.select("least", "same", "doc_id", "start").join(found, ["least", "same"])
            .select("group", "parent", "size", "doc_id", (F.col("start") + F.col("offset")).alias("start")))


def without_spans(data: bytes, spans: list[tuple[int, int]]) -> tuple[bytes, int]:
    """The bytes outside all ``(start, end)`` spans, and the number of runs taken out."""
    kept, at, runs = [], 0, 0
    for start, end in sorted(spans):
        if start > at or not runs:
            kept.append(data[at:start])
            runs += 1
        at = max(at, end)
    return b"".join(kept) + data[at:], runs


def remove_repeats(docs: DataFrame, length: int = LENGTH, group_limit: int = GROUP_LIMIT) -> DataFrame:
    """``doc_id, n_bytes, n_spans, kept`` per row: what is left without any repeated byte.

    A byte goes if a string of ``length`` bytes over it also starts anywhere else;
    all strings are judged on the input. Needs distinct doc_ids: repeated ones
    lose the spans of all their rows. Texts without repeats stay whole.
    """
    spans = (find_repeats(docs, length, group_limit).groupBy("doc_id", "start")
             .agg(F.max("size").alias("size")).groupBy("doc_id")
             .agg(F.collect_list("start").alias("starts"), F.collect_list("size").alias("sizes")))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text, starts, sizes in zip(batch["text"], batch["starts"], batch["sizes"]):
                data = _utf8(text)
                spans = [] if starts is None else [(a, a + n) for a, n in zip(starts.tolist(), sizes.tolist())]
                rows.append((len(data), *without_spans(data, spans)[::-1]))
            out = pd.DataFrame(rows, columns=["n_bytes", "n_spans", "kept"])
            yield out.assign(doc_id=batch["doc_id"].to_numpy())[["doc_id", "n_bytes", "n_spans", "kept"]]
    return (docs.select("doc_id", "text").join(spans, "doc_id", "left")
            .mapInPandas(run, "doc_id long, n_bytes long, n_spans long, kept binary"))


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, removed bytes and digest of the rest of every document."""
    left = remove_repeats(read_table(spark, data_dir, "documents"))
    return left.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
                       "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
