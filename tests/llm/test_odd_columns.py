"""Large ids beside nulls, and columns named like inner ones, pass through every operator unchanged.

All texts and pages here are made up for the tests.
"""

import zstandard
from pyspark.sql import functions as F

from metroscope.llm import archives, bpe, mixing, quality, secrets, simhash

LARGE = (1 << 60) + 1
DOCS = ("doc_id long, text string, source string, parent long, _id string, _text string, _shards string, "
        "_copies string, row string, document string, id string, decoded string")


def _docs(spark):
    texts = ["The old mill by the river was sold to a family from the next valley last spring.",
             "Bread needs flour, water, salt and patience; the rest is a warm oven.", None]
    return spark.createDataFrame([(LARGE + 2 * i, t, "a", None if i else LARGE, *"abcdefgh") for i, t in enumerate(texts)]
                                 + [(None, "Nobody gave this short text about sheep an id.", "a", LARGE, *"abcdefgh")],
                                 DOCS).coalesce(1)


def test_ids_and_other_columns_stay_exact(spark):
    docs = _docs(spark)
    rows = sorted(map(tuple, docs.collect()), key=str)
    ids = {r[0] for r in rows}
    labels = spark.createDataFrame([(LARGE, 1)], "doc_id long, quality int")
    assert {r["doc_id"] for r in simhash.near_duplicates(docs).collect()} == ids
    assert {r["doc_id"] for r in secrets.find_secrets(docs).collect()} == ids
    assert {r["doc_id"] for r in quality.document_statistics(docs).collect()} == ids
    assert {r["doc_id"] for r in bpe.encode_documents(docs, bpe.default_tokenizer()).collect()} == ids
    assert sorted(map(tuple, secrets.redact_secrets(docs).collect()), key=str) == rows
    assert sorted(map(tuple, quality.keep_good_documents(docs, labels, least=0.0).collect()), key=str) == rows
    assert sorted(map(tuple, simhash.keep_one_per_group(docs).collect()), key=str) == rows
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns and {tuple(r) for r in mixed.collect()} == {r for r in rows if r[1]}


def test_decoded_texts_replace_a_column_of_that_name(spark):
    path = bpe.default_tokenizer()
    coded = bpe.encode_documents(_docs(spark), path, decode=True)
    apart = bpe.decode_documents(coded.withColumn("decoded", F.lit("old")), path)
    assert apart.columns == coded.columns == ["doc_id", "ids", "decoded"]
    assert sorted(map(str, apart.collect())) == sorted(map(str, coded.collect()))


def test_archives_refer_to_large_page_ids(spark, scratch):
    pages = spark.createDataFrame([(LARGE, "http://a.example", "<p>same</p>"), (LARGE + 1, None, "<p>same</p>"),
                                   (None, "http://b.example", "<p>same</p>"), (None, None, None)],
                                  "page_id long, url string, html string").coalesce(1)
    archives.write_archives(pages, f"{scratch}/warc")
    got = archives.read_archives(spark, f"{scratch}/warc").select("page_id", "record_type", "refers_to", "payload_bytes")
    assert sorted(map(tuple, got.collect()), key=str) == sorted(
        [(LARGE, "response", None, 11), (LARGE + 1, "revisit", LARGE, 11), (None, "response", None, 11),
         (None, "response", None, 0)], key=str)


def test_archives_of_other_writers_are_read(spark, tmp_path):
    record = lambda kind, i, block: (f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:uuid:{i}>\r\nWARC-Date: "
                                     f"2020-01-01T00:00:00Z\r\nContent-Length: {len(block)}\r\n\r\n").encode() + block + b"\r\n\r\n"
    plain = zstandard.ZstdCompressor(write_content_size=False)
    frames = []
    for r in (record("warcinfo", "a-1", b"software: made-up"), record("response", "a-2", b"HTTP/1.1 200 OK\r\n\r\nhello")):
        stream = plain.compressobj()
        frames.append(stream.compress(r) + stream.flush())
    (tmp_path / "other.warc.zst").write_bytes(b"".join(frames))
    got = archives.read_archives(spark, str(tmp_path)).select("page_id", "record_type", "payload").collect()
    assert [(r[0], r[1], bytes(r[2])) for r in got] == [(None, "warcinfo", b"software: made-up"), (None, "response", b"hello")]
