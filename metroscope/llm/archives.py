"""Web archives: WARC records in Zstandard files with a shared dictionary.

An archive starts with a skippable frame that holds the dictionary; then every
record is a frame of its own, so single records can be read at their offset.
Spark's text writer stores the frames: its line separator is an empty skippable
frame, which Zstandard readers pass over. Files thus get Spark's commit protocol
on any file system, and retried tasks leave no partial archive.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metroscope.llm.tables import read_table
from metroscope.session import scratch_dir

#: Magic numbers of Zstandard frames, of skippable frames, and of the one holding a dictionary.
FRAME_MAGIC = 0xFD2FB528
SKIPPABLE_MAGIC = 0x184D2A50
DICTIONARY_MAGIC = 0x184D2A5D
#: An empty skippable frame as text: "P*M\x18" and a length of zero.
SEPARATOR = struct.pack("<II", SKIPPABLE_MAGIC, 0).decode("ascii")
DICTIONARY_BYTES = 16_384
TRAINING_RECORDS = 200
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
ID_PREFIX = "urn:page:"


class ArchiveError(ValueError):
    """An archive that breaks the format: a bad frame, header or length."""


def payload_digest(payload: bytes) -> str:
    """Upper-case base32 SHA-1."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode("ascii")


def warc_record(record_id: int | None, url: str | None, payload: bytes, refers_to: int | None = None) -> bytes:
    """A response, or with ``refers_to`` a revisit that keeps only the HTTP header."""
    block = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
             f"Content-Length: {len(payload)}\r\n\r\n").encode("ascii")
    fields = [("WARC-Type", "response" if refers_to is None else "revisit"),
              ("WARC-Record-ID", f"<{ID_PREFIX}{'' if record_id is None else record_id}>"),
              ("WARC-Date", "1970-01-01T00:00:00Z"),
              ("WARC-Target-URI", re.sub(r"\s", "%20", url or "about:blank")),
              ("Content-Type", "application/http; msgtype=response"),
              ("WARC-Payload-Digest", f"sha1:{payload_digest(payload)}")]
    if refers_to is None:
        block += payload
    else:
        fields += [("WARC-Refers-To", f"<{ID_PREFIX}{refers_to}>"), ("WARC-Profile", IDENTICAL)]
    fields.append(("Content-Length", str(len(block))))
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields) + "\r\n"
    return head.encode("utf-8") + block + b"\r\n\r\n"


def _dictionary(samples: list[bytes]) -> bytes:
    """A dictionary trained on the records, or their last bytes where there are too few to train."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(s[:1024] for s in samples)[:DICTIONARY_BYTES] or b"WARC/1.1\r\n"


def write_archives(pages: DataFrame, path: str, min_revisit_bytes: int = 0) -> None:
    """Write ``pages(page_id, url, html)`` as archives below ``path``, one per partition.

    Of records with equal payloads of at least ``min_revisit_bytes`` bytes the one
    with the smallest page_id is a response and the others revisit it. A null
    page is an empty payload; a page without a page_id is always a response. A repeated row with the smallest page_id is a
    response each time. An empty table gives archives without records.
    """
    bytes_of = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    digest = F.sha2(bytes_of, 256)
    plain = pages.select("page_id", "url", "html")
    ids = plain.select("page_id", digest.alias("digest"), F.octet_length(bytes_of).alias("size"))
    first = (ids.where(F.col("size") >= min_revisit_bytes).groupBy("digest")
             .agg(F.min("page_id").alias("first"), F.count("*").alias("many")).where("many > 1"))
    records = (plain.withColumn("digest", digest).join(first, "digest", "left")
               .select("page_id", "url", "html",
                       F.when(F.col("first") != F.col("page_id"), F.col("first")).alias("refers_to")))

    def frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compress = None
        frame_batch = lambda found: pa.RecordBatch.from_arrays([pa.array(found, pa.binary())], ["frame"])
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                rows = [warc_record(i, u, (h or "").encode("utf-8", "surrogatepass"), r)
                        for i, u, h, r in zip(*(column.to_pylist() for column in batch.slice(at, 256).columns))]
                if compress is None:
                    raw = _dictionary(rows[:TRAINING_RECORDS])
                    yield frame_batch([struct.pack("<II", DICTIONARY_MAGIC, len(raw)) + raw])
                    compress = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(raw),
                                                        write_checksum=True, write_content_size=True).compress
                yield frame_batch([compress(r) for r in rows])
    (records.mapInArrow(frames, "frame binary").select(F.col("frame").cast("string").alias("value"))
     .write.option("lineSep", SEPARATOR).text(path))


def split_frames(data: bytes) -> Iterator[tuple[int, bytes]]:
    """Magic number and bytes of every frame; a skippable frame comes without its header."""
    at = 0
    while at < len(data):
        if len(data) - at < 8:
            raise ArchiveError(f"{len(data) - at} stray bytes at offset {at}")
        magic, size = struct.unpack_from("<II", data, at)
        if magic & 0xFFFFFFF0 == SKIPPABLE_MAGIC:
            if at + 8 + size > len(data):
                raise ArchiveError(f"the skippable frame at offset {at} is cut off")
            yield magic, data[at + 8:at + 8 + size]
            at += 8 + size
            continue
        if magic != FRAME_MAGIC:
            raise ArchiveError(f"no frame at offset {at}")
        end = _frame_end(data, at)
        yield magic, data[at:end]
        at = end


def _frame_end(data: bytes, at: int) -> int:
    """End of a compressed frame, from the sizes of its blocks."""
    try:
        end = at + zstandard.frame_header_size(data[at:at + 18])
        last = 0
        while not last:
            block = int.from_bytes(data[end:end + 3], "little")
            last, kind, size = block & 1, block >> 1 & 3, block >> 3
            end += 3 + (1 if kind == 1 else size)
            if end > len(data):
                raise ArchiveError(f"the frame at offset {at} is cut off")
    except zstandard.ZstdError as error:
        raise ArchiveError(f"bad frame header at offset {at}: {error}") from error
    return end + 4 * (data[at + 4] >> 2 & 1)


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Header fields (lower-case names) and block of one record, with its lengths validated."""
    head, found, rest = record.partition(b"\r\n\r\n")
    lines = head.decode("utf-8").split("\r\n")
    if not found or not re.fullmatch(r"WARC/1\.[01]", lines[0]):
        raise ArchiveError(f"not a WARC record: {record[:40]!r}")
    fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines[1:])}
    missing = {"warc-type", "warc-record-id", "warc-date", "content-length"} - fields.keys()
    if missing:
        raise ArchiveError(f"missing header fields: {', '.join(sorted(missing))}")
    if not fields["content-length"].isdigit() or len(rest) != int(fields["content-length"]) + 4 \
            or rest[-4:] != b"\r\n\r\n":
        raise ArchiveError(f"{fields['warc-record-id']}: its length is not {fields['content-length']}")
    return fields, rest[:-4]


def archive_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Records of one archive: the leading dictionary first, then one record per frame."""
    decompress = None
    for magic, frame in split_frames(data):
        if magic == DICTIONARY_MAGIC and decompress is None:
            raw = zstandard.decompress(frame) if frame[:4] == struct.pack("<I", FRAME_MAGIC) else frame
            decompress = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(raw))
        elif magic == FRAME_MAGIC:
            decompress = decompress or zstandard.ZstdDecompressor()
            try:  # not all writers store a frame's content size, so it is read as a stream
                yield parse_record(decompress.decompressobj().decompress(frame))
            except zstandard.ZstdError as error:
                raise ArchiveError(f"a record can't be decompressed: {error}") from error


RECORD = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()),
                    ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                    ("payload", pa.binary())])


def _page_of(record_id: str | None) -> int | None:
    """The page_id that a record id names; null for ids of other writers."""
    number = (record_id or "").strip("<>").removeprefix(ID_PREFIX)
    return int(number) if re.fullmatch("-?[0-9]{1,19}", number) else None


def _record_row(fields: dict[str, str], block: bytes) -> tuple:
    """One row of RECORD; only HTTP blocks have a header before the payload."""
    revisit = fields["warc-type"] == "revisit"
    http, _, payload = block.partition(b"\r\n\r\n") if block.startswith(b"HTTP/") else (b"", b"", block)
    size = re.search(rb"(?i)^content-length: *(\d+)", http, re.M)
    stated = fields.get("warc-payload-digest", "").removeprefix("sha1:")
    if not revisit and (size and len(payload) != int(size[1]) or stated and payload_digest(payload) != stated):
        raise ArchiveError(f"{fields['warc-record-id']}: its payload differs from its length or digest")
    return (_page_of(fields["warc-record-id"]), fields.get("warc-target-uri"),
            int(size[1]) if size else None if revisit else len(payload),
            stated or (None if revisit else payload_digest(payload)), fields["warc-type"],
            _page_of(fields.get("warc-refers-to")), None if revisit else payload)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the archives below ``path``.

    Returns ``page_id, url, payload_bytes, payload_digest, record_type, refers_to,
    payload``. Size and digest are those of the full payload also for revisits,
    whose own payload is null. A payload is checked against its stated size and
    digest; a record that breaks the format fails the read with its reason. Records
    of other writers have no page_id, and those without an HTTP header, such as
    ``warcinfo``, are all payload.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        as_batch = lambda rows: pa.RecordBatch.from_arrays(
            [pa.array(column, kind) for column, kind in zip(zip(*rows), RECORD.types)], schema=RECORD)
        for batch in batches:
            for data in batch.column(0):
                rows = []
                for record in archive_records(data.as_py()):
                    rows.append(_record_row(*record))
                    if len(rows) == 256:
                        yield as_batch(rows)
                        rows = []
                if rows:
                    yield as_batch(rows)
    return (spark.read.format("binaryFile").load(path).select("content")
            .mapInArrow(run, "page_id long, url string, payload_bytes long, payload_digest string, "
                             "record_type string, refers_to long, payload binary"))


def page_archive_records(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every page to archives and return what reading them back gives."""
    path = out_dir or scratch_dir(spark, "archives")
    write_archives(read_table(spark, data_dir, "pages"), path)
    return read_archives(spark, path).drop("payload", "url")
