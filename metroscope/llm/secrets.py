"""Finding secrets in texts by patterns and by lexing assignments.

Three patterns give the base findings. An assignment-aware lexer adds more: it
reads source and configuration syntax (``name = "literal"``, ``"name": "literal"``,
``name=other_name``) into name-literal pairs, follows names that are assigned
from other names to the literal they hold, and scores a literal by how sensitive
the names are that it reaches.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metroscope.llm.tables import from_texts, read_table

ASSIGN = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                    r"([A-Za-z0-9+/_.=-]+)")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")
KINDS = ("assign", "access", "hex", "literal")

#: Name, operator and right side (quoted literal, name or bare value) of an assignment, each of any
#: length. Names are only tried where they begin and runs are taken whole, so the time is linear.
PAIR = re.compile(r"""(?<![A-Za-z0-9_.-])[0-9.-]*+(?P<name>[A-Za-z_][A-Za-z0-9_.-]*+)["']?"""
                  r"""[\x20\t]*+(?::=|=>|[:=])[\x20\t]*+"""
                  r"""(?:"(?P<double>[^"\n]++)"|'(?P<single>[^'\n]++)'|(?P<bare>[A-Za-z0-9_+/.=-]++))""")
#: Words in names that hold credentials, with their weight.
SENSITIVE_PARTS = {"password": 3.0, "passwd": 3.0, "passphrase": 3.0, "pwd": 2.5, "secret": 3.0,
                   "token": 2.5, "apikey": 3.0, "credential": 2.5, "private": 2.0, "auth": 1.5,
                   "authorization": 1.5,
                   "access": 1.0, "key": 1.5}
#: Words of a name: runs of one case, so that ``clientSecret`` has two.
NAME_WORDS = re.compile("[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
#: What a run may hold without a break: ``dbpassword``, ``authtoken`` and ``credentials``, but not ``author``.
JOINED_WORDS = re.compile("(?:[a-z]*(?=passw|passphrase)|client|app|my|db|user|admin|root|master)?"
                          f"((?:{'|'.join(sorted(SENSITIVE_PARTS, key=len, reverse=True))})+)s?")
SENSITIVE = re.compile("(?ai:" + "|".join(SENSITIVE_PARTS) + "|api_key)")
PRIVATE_KEY = re.compile("-----BEGIN [A-Z0-9 ]*PRIVATE KEY")
IDENTIFIER = re.compile(r"[A-Za-z_][A-Za-z0-9_.]*\Z")
MIN_SCORE = 4.5
MIN_LITERAL = 8

Span = tuple[int, int, int]


def _sensitivity(name: str) -> float:
    """Summed weight of the sensitive words in a name; parts of other words don't count."""
    words = NAME_WORDS.findall(name)
    words += ["apikey" for a, b in zip(words, words[1:]) if (a + b).lower() == "apikey"]
    found = " ".join(m[1] for w in words if (m := JOINED_WORDS.fullmatch(w.lower())))
    return sum(weight for part, weight in SENSITIVE_PARTS.items() if part in found)


def _entropy(value: str) -> float:
    """Bits per character."""
    n = len(value)
    return -sum(c / n * math.log2(c / n) for c in Counter(value).values())


def _randomness(value: str) -> float:
    """Bits per character, plus one for each of digits and mixed case.

    Of several words the most random one counts, or the bits per character of
    them all: a passphrase is a secret though each of its words is plain.
    """
    words = value.split()
    if len(words) > 1:
        return max(_entropy(value), *map(_randomness, words))
    mixed = value.lower() != value and value.upper() != value
    return _entropy(value) + any(c.isdigit() for c in value) + mixed


def base_spans(text: str) -> list[Span]:
    """Pattern findings as (start, kind, end), leftmost and non-overlapping per kind."""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if m.end(1) - m.start(1) >= 12]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 18]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def _score_literals(text: str, at: int, scores: dict[Span, float]) -> None:
    """Note the weight of the names that reach each literal of ``text``, which starts at ``at``."""
    literals: dict[str, list[Span]] = {}
    for m in PAIR.finditer(text):
        name, group = m["name"], m.lastgroup
        value, span = m[group], (at + m.start(group), 3, at + m.end(group))
        weight = _sensitivity(name)
        if group != "bare" and SENSITIVE.search(value):
            _score_literals(value, span[0], scores)
        if group == "bare" and IDENTIFIER.match(value) and value in literals:
            reached = literals[value]
        elif len(value) >= MIN_LITERAL and not value.isspace():
            reached = [span]
            if PRIVATE_KEY.search(value):
                weight = math.inf
        else:
            literals.pop(name, None)
            continue
        literals[name] = reached
        for s in reached:
            scores[s] = max(scores.get(s, 0.0), weight)


def literal_spans(text: str) -> list[Span]:
    """Literals that reach a sensitive name, directly or through other names.

    Quoted literals may hold white space, and assignments of their own, which are
    read too. Private keys in PEM form count under any name.
    """
    if not SENSITIVE.search(text):
        return []
    scores: dict[Span, float] = {}
    _score_literals(text, 0, scores)
    return sorted(s for s, weight in scores.items()
                  if weight > 0 and weight + _randomness(text[s[0]:s[2]]) >= MIN_SCORE + 1.5)


def joined(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def find_secrets(docs: DataFrame) -> DataFrame:
    """Every secret found in ``docs(doc_id, text, ...)``, one row per input row.

    Returns ``doc_id, base, spans``: arrays of ``kind, start, end`` in code
    points, end exclusive, by start and then kind. ``base`` has the pattern
    findings, ``spans`` also the literals found by assignment. Null and empty
    texts have none. Whole texts are read, however long.
    """
    span = "array<struct<kind:string,start:int,end:int>>"
    spans_type = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
    as_rows = lambda spans: [{"kind": KINDS[k], "start": a, "end": b} for a, k, b in spans]

    def scan(texts: list[str | None]) -> list[pa.Array]:
        base = [base_spans(text) if text else [] for text in texts]
        full = [sorted(found + literal_spans(text)) if text else [] for found, text in zip(base, texts)]
        return [pa.array([as_rows(spans) for spans in column], spans_type) for column in (base, full)]
    return from_texts(docs, scan, f"base {span}, spans {span}")


def redact(text: str | None, mark: str = "[SECRET]") -> str | None:
    """The text with every secret replaced by ``mark``; overlapping findings give one mark."""
    if not text:
        return text
    out, at, covered = [], 0, 0
    for start, _, end in sorted(base_spans(text) + literal_spans(text)):
        if start >= covered:
            out += [text[at:start], mark]
        covered = at = max(covered, end)
    return "".join(out) + text[at:] if out else text


def redact_secrets(docs: DataFrame, mark: str = "[SECRET]") -> DataFrame:
    """``docs`` with the secrets in ``text`` replaced; every row and column stays."""
    at = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1024):
                part = batch.slice(start, 1024)
                clean = pa.array([redact(t, mark) for t in part.column(at).to_pylist()], pa.string())
                yield part.set_column(at, part.schema.names[at], clean)
    return docs.mapInArrow(run, docs.schema)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, digest and positions of the secrets in every document."""
    found = find_secrets(read_table(spark, data_dir, "documents"))
    text = lambda column: F.array_join(F.transform(column, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long")
    return found.select("doc_id", *[count(k).alias(f"n_{k}") for k in KINDS[:3]],
                        F.sha2(text("base").cast("binary"), 256).alias("base_sha256"),
                        text("spans").alias("spans"))
