"""Finding short license notices in texts, misspelt and reworded ones included.

A notice of up to k edits is cut into k + 1 pieces. However the edits fall, one
piece stays whole, so an exact search for all pieces locates every candidate.
The regex library then matches the notice with at most k errors around each
candidate, which gives the span and the number of edits.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metroscope.llm.tables import read_table

#: Phrases that name a license outright, as lower-case words with one space between them.
BASE_NOTICES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Other short notices and the license or term that each stands for.
MORE_NOTICES = {
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "boost software license": "boost",
    "mit licence": "mit",
    "bsd license": "bsd",
    "bsd licence": "bsd",
    "cc by nc": "cc-by-nc",
    "cc by sa": "cc-by-sa",
    "cc by nd": "cc-by-nd",
    "creative commons attribution": "cc-by",
    "creative commons zero": "cc0",
    "dedicated to the public domain": "public-domain",
    "all rights reserved": "all-rights-reserved",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "redistribution and use in source and binary forms with or without modification": "bsd",
    "permission to use copy modify and or distribute this software for any purpose": "isc",
    "this is free and unencumbered software released into the public domain": "unlicense",
}
#: One edit is allowed per so many characters of a notice, up to MAX_EDITS.
CHARACTERS_PER_EDIT = 12
MAX_EDITS = 4

#: Bytes of a UTF-8 text as the search sees them: lower case, anything but letters and digits a space.
_FOLDED = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256)).lower()
WORD = regex.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def allowed_edits(notice: str) -> int:
    return min(MAX_EDITS, len(notice) // CHARACTERS_PER_EDIT)


class NoticeSearch:
    """Searches texts for ``notices`` (phrase to label), each within its own number of edits."""

    def __init__(self, notices: dict[str, str]):
        self.notices = list(notices.items())
        self.patterns, pieces = [], {}
        for i, (notice, _) in enumerate(self.notices):
            edits = allowed_edits(notice)
            self.patterns.append(regex.compile(rf"(?b)(?<= )(?:{regex.escape(notice, literal_spaces=True)})"
                                               rf"{{e<={edits}}}(?= )"))
            cuts = [len(notice) * p // (edits + 1) for p in range(edits + 2)]
            for start, end in zip(cuts, cuts[1:]):
                pieces.setdefault(notice[start:end], []).append((i, end))
        self.pieces = ahocorasick.Automaton()
        for piece, owners in pieces.items():
            self.pieces.add_word(piece, owners)
        self.pieces.make_automaton()

    def find(self, words: str) -> list[tuple[int, int, int, int]]:
        """``(start, end, notice, edits)`` of every notice in words with single spaces around them.

        A match starts and ends with a word. Of overlapping matches of one notice the
        closest stays; exact ones always stay.
        """
        candidates = {(i, at + 1 - end) for at, owners in self.pieces.iter(words) for i, end in owners}
        matches = set()
        for i, at in candidates:
            edits = allowed_edits(self.notices[i][0])
            begin = max(0, at - edits - 1)
            m = self.patterns[i].search(words[begin:at + len(self.notices[i][0]) + edits + 1])
            if m:
                matches.add((i, sum(m.fuzzy_counts), begin + m.start(), begin + m.end()))
        found, last = [], {}
        for i, edits, start, end in sorted(matches):
            taken = last.setdefault(i, [])
            if not edits or all(end <= a or start >= b for a, b in taken):
                taken.append((start, end))
                found.append((start, end, i, edits))
        return sorted(found)


def _notices(search: NoticeSearch, text: bytes | None) -> tuple[int, list[dict]]:
    """Number of words, and the notices with their places in words and in characters."""
    words = (text or b"").translate(_FOLDED).split()
    folded = f" {b' '.join(words).decode('utf-8', 'surrogatepass')} "
    found = search.find(folded)
    if not found:
        return len(words), []
    spans = [m.span() for m in WORD.finditer(text.decode("utf-8", "surrogatepass"))]
    out, word, at = [], -1, 0
    for start, end, i, edits in found:
        word, at = word + folded.count(" ", at, start), start
        last = word + folded.count(" ", start, end)
        notice, label = search.notices[i]
        out.append({"label": label, "notice": notice, "edits": edits, "word": word,
                    "start": spans[word][0], "end": spans[last][1]})
    return len(words), out


NOTICE = pa.struct([("label", pa.string()), ("notice", pa.string()), ("edits", pa.int32()), ("word", pa.int64()),
                    ("start", pa.int64()), ("end", pa.int64())])


def find_notices(docs: DataFrame, notices: dict[str, str] | None = None) -> DataFrame:
    """``doc_id, n_words, notices`` for every row of ``docs(doc_id, text, ...)``.

    ``notices`` lists each match with its label, the notice's own wording, the edits
    between the two, its first word (from 0) and its span in code points, end
    exclusive. Words are runs of letters, digits and characters beyond ASCII; case,
    punctuation and line breaks don't matter. Whole texts are searched, however
    long. Null and empty texts have no words; repeated rows give equal results.
    """
    notices = notices or BASE_NOTICES | MORE_NOTICES

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = NoticeSearch(notices)
        for batch in batches:
            results = [_notices(search, text.as_py()) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([n for n, _ in results], pa.int64()),
                 pa.array([found for _, found in results], pa.list_(NOTICE))], ["doc_id", "n_words", "notices"])
    struct = "struct<label:string,notice:string,edits:int,word:long,start:long,end:long>"
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return (docs.select("doc_id", F.col("text").cast("binary"))
            .mapInArrow(run, f"doc_id {id_type}, n_words long, notices array<{struct}>"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices of every document: exact base phrases, all labels and the best match's similarity.

    ``score`` is 1 less the edits per character of the closest notice, 0 without any.
    """
    found = find_notices(read_table(spark, data_dir, "documents"))
    base = F.filter("notices", lambda m: (m["edits"] == 0) & m["notice"].isin(list(BASE_NOTICES)))
    labels = lambda matches: F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda m: m["label"]))), ",")
    likeness = F.transform("notices", lambda m: 1 - m["edits"] / F.length(m["notice"]))
    words = F.transform("base", lambda m: m["word"])
    return (found.withColumn("base", base)
            .select("doc_id", "n_words", F.size("base").cast("long").alias("n_base"),
                    F.array_min(words).alias("first_word"), F.array_max(words).alias("last_word"),
                    labels(F.col("base")).alias("base_labels"), labels(F.col("notices")).alias("labels"),
                    F.coalesce(F.array_max(likeness), F.lit(0.0)).alias("score")))
