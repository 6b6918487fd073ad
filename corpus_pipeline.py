"""From raw documents to token ids: filter, deduplicate, redact, mix and encode a corpus.

Every stage takes all documents that the one before it kept, as a stored table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from metroscope.llm.bpe import default_tokenizer, encode_documents
from metroscope.llm.mixing import mix_documents
from metroscope.llm.quality import keep_good_documents
from metroscope.llm.secrets import redact_secrets
from metroscope.llm.simhash import keep_one_per_group
from metroscope.llm.tables import read_table
from metroscope.sources.files import store


def quality_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality score rejects go."""
    return keep_good_documents(docs, read_table(spark, sf_dir, "labels"))


def simhash_near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near-duplicates one document stays."""
    return keep_one_per_group(docs)


def secret_scans(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Secrets in the texts are replaced by a mark; all documents stay."""
    return redact_secrets(docs)


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents come as often as their source's target weight asks for, shuffled."""
    return mix_documents(docs)


def bpe_encoding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document in the mix, and the text that they decode to."""
    return encode_documents(docs, default_tokenizer(), decode=True)


STAGES = [
    ("quality classifier", quality_classifier),
    ("simhash near-dedup", simhash_near_dedup),
    ("secret scans", secret_scans),
    ("source mixing", source_mixing),
    ("bpe encoding", bpe_encoding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written once and read back."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
