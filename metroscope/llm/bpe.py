"""BPE encoding and decoding of whole corpora with reuse of content-defined chunks.

Texts are cut where a rolling hash of the last characters has its low bits clear,
so equal passages give equal chunks wherever they stand. A chunk is encoded once
per worker and then reused. Cuts fall anywhere, also inside words; each join is
repaired by re-encoding the text around it, widened on both sides until it ends
at white space. The vocabulary never merges across white space, so from there on
the repaired ids agree exactly with those of the whole text.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from metroscope.llm.tables import read_table

#: Characters that a cut looks back on, and the mean number of characters in a chunk.
WINDOW = 16
MEAN_CHUNK = 256
#: Entries that a worker remembers of chunks and of the words they consist of.
CHUNK_ENTRIES = 1 << 16
WORD_ENTRIES = 1 << 19
#: Latin letters with plain marks after them. An apostrophe may belong to a contraction and
#: "<" may open a special token, so words with those are encoded as they stand.
LETTERS_AND_MARKS = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([^\sA-Za-z0-9'<\x80-\U0010ffff]*)")


def chunk_ends(text: str, window: int = WINDOW, mean: int = MEAN_CHUNK) -> list[int]:
    """End offsets of a text's chunks; a cut depends only on the ``window`` characters before it."""
    mixed = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4")
    size, step = len(mixed), 1
    if size <= window:
        return [size]
    factor = 0x9E3779B1
    while step < window:  # doubling: each value then covers 2 * step characters
        mixed = mixed[:-step] * np.uint32(factor) + mixed[step:]
        factor = factor * factor & 0xFFFFFFFF
        step *= 2
    ends = (np.flatnonzero(mixed * np.uint32(0x85EBCA6B) < (1 << 32) // mean) + window).tolist()
    return ends if ends and ends[-1] == size else [*ends, size]


class ChunkEncoder:
    """Encodes texts as one tokenizer does, reusing what it has encoded before.

    Ids are kept as the bytes of 32-bit integers, which join fast and take
    little memory. What is remembered is bounded; a full memory starts anew.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        split = self.tokenizer.pre_tokenizer.pre_tokenize_str
        self.byte_letters = {ord(c): split(c)[0][0] for c in "àáâãäåæçèéêëìíîïðñòóôõöøùúûüýþßÿ"}
        self.words: dict[str, bytes] = {}
        self.stems: dict[str, bytes] = {}
        self.chunks: dict[str, tuple[str, bytes, str] | None] = {}

    def _stem(self, letters: str) -> bytes:
        """Ids of lower-case Latin letters, which no normalization changes and no pattern splits."""
        ids = self.stems.get(letters)
        if ids is None:
            found = self.tokenizer.model.tokenize(letters.translate(self.byte_letters))
            ids = array("i", [token.id for token in found]).tobytes()
            if len(self.stems) >= WORD_ENTRIES:
                self.stems.clear()
            self.stems[letters] = ids
        return ids

    def _plain(self, text: str) -> bytes:
        return array("i", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _word(self, word: str) -> bytes:
        """A new word; letters and the marks after them are always encoded apart."""
        m = LETTERS_AND_MARKS.fullmatch(word)
        if m:
            ids = self._stem(m[1].lower())
            if m[2]:
                ids += self.words.get(m[2]) or self._word(m[2])
        else:
            ids = self._plain(word)
        if len(self.words) >= WORD_ENTRIES // 2:
            self.words.clear()
        if len(word) <= 64:
            self.words[word] = ids
        return ids

    def _between_spaces(self, text: str) -> bytes:
        """Ids of text that starts and ends at white space."""
        known, new = self.words.get, self._word
        return b"".join([ids if (ids := known(word)) is not None else new(word)
                         for word in text.replace("\n", " ").split(" ")])

    def _chunk(self, chunk: str) -> tuple[str, bytes, str] | None:
        """The chunk's text before its first space, the ids up to its last, and the rest."""
        if chunk in self.chunks:
            return self.chunks[chunk]
        first, last = chunk.find(" "), chunk.rfind(" ")
        known = None if first < 0 else (chunk[:first], self._between_spaces(chunk[first:last + 1]),
                                        chunk[last + 1:])
        if len(self.chunks) >= CHUNK_ENTRIES:
            self.chunks.clear()
        if len(chunk) <= 16 * MEAN_CHUNK:
            self.chunks[chunk] = known
        return known

    def encode(self, text: str | None) -> np.ndarray:
        """Token ids of the whole text."""
        out: list[bytes] = []
        start, join = 0, ""
        for end in chunk_ends(text) if text else []:
            known = self._chunk(text[start:end])
            if known is None:
                join += text[start:end]
            else:
                out += (self._between_spaces(join + known[0]), known[1])
                join = known[2]
            start = end
        out.append(self._between_spaces(join))
        return np.frombuffer(b"".join(out), dtype="<i4")


def _decoder(tokenizer: Tokenizer) -> Callable[[list[int]], str]:
    """Turns ids into text; without a decoder of its own, a vocabulary joins token texts with spaces."""
    if tokenizer.decoder is not None:
        return lambda ids: tokenizer.decode(ids, skip_special_tokens=False)
    size = max(tokenizer.get_vocab(with_added_tokens=True).values()) + 1
    texts = [tokenizer.id_to_token(i) or "" for i in range(size)]
    return lambda ids: " ".join([texts[i] for i in ids])


def _shipped(spark: SparkSession, path: str) -> str:
    """Send the tokenizer file to the executors; returns the name they find it by."""
    spark.sparkContext.addFile(path)
    return os.path.basename(path)


def encode_documents(docs: DataFrame, tokenizer_file: str, decode: bool = False) -> DataFrame:
    """``doc_id, ids`` for every row of ``docs(doc_id, text, ...)``; ids as the tokenizer gives them.

    With ``decode`` a column ``decoded`` follows, as ``decode_documents`` gives it. No
    special tokens are added, and nothing is truncated or padded. Null and empty texts
    have no ids. ``tokenizer_file`` must drop white space between words, as vocabularies
    with word ends do.
    """
    name = _shipped(docs.sparkSession, tokenizer_file)
    schema = docs.select("doc_id", F.array().cast("array<int>").alias("ids"),
                         *([F.lit("").alias("decoded")] if decode else [])).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ChunkEncoder(SparkFiles.get(name))  # ends with the task, and its memory with it
        text_of = _decoder(encoder.tokenizer) if decode else None
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                ids = [encoder.encode(t.as_py()) for t in part.column(1)]
                columns = [part.column(0), pa.array(ids, pa.list_(pa.int32()))]
                if decode:
                    columns.append(pa.array([text_of(x.tolist()) for x in ids], pa.string()))
                yield pa.RecordBatch.from_arrays(columns, schema.names)
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def decode_documents(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """``encoded`` with a column ``decoded``: the text that the tokenizer gives for ``ids``.

    Special tokens stay in the text. Null and empty id lists give the empty text. A
    column that was called ``decoded`` is replaced.
    """
    encoded = encoded.drop("decoded")
    name = _shipped(encoded.sparkSession, tokenizer_file)
    at = encoded.columns.index("ids")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        text_of = _decoder(Tokenizer.from_file(SparkFiles.get(name)))
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                found = [text_of(x.values.to_pylist() if x.is_valid else []) for x in part.column(at)]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(found, pa.string())],
                                                 [*part.schema.names, "decoded"])
    schema = encoded.select("*", F.lit("").alias("decoded")).schema
    return encoded.mapInArrow(run, schema)


def default_tokenizer() -> str:
    """The vocabulary with word ends in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of every document."""
    path = tokenizer_file or default_tokenizer()
    coded = encode_documents(read_table(spark, data_dir, "documents"), path, decode=True)
    ids = F.array_join(F.col("ids").cast("array<string>"), " ")
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(ids.cast("binary"), 256).alias("ids_sha256"),
                        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
