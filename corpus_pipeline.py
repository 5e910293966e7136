"""From raw documents to token ids: filter, clean, deduplicate, mix, encode.

Each stage takes ``(spark, docs, base_dir)`` and works on all rows that the one
before it kept. Their results are written as Parquet and read again, so a lost
executor costs one stage at most. All stages but the last return the columns
of the ``documents`` table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinframe.llm import byte_bpe, line_dedup, minhash_dedup, mixing, quality_rules
from coinframe.sources import workspace
from coinframe.sources.tables import read_table


def good_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that pass the current quality policy."""
    return quality_rules.keep_good(docs, "v1")


def without_repeated_lines(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Texts without lines that an earlier document has, with their new length."""
    return line_dedup.remove_repeated_lines(docs).withColumn("n_chars", F.char_length("text").cast("long"))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word shingles."""
    return minhash_dedup.keep_one(docs)


def mixed(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents as often as the source mix takes them."""
    return mixing.mix(docs)


def tokenized(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token ids of every text, decoded again to confirm that they give it back."""
    return byte_bpe.encode(docs.select("doc_id", "source", "text"), byte_bpe.ranks_file(), confirm=True).drop("text")


STAGES = [
    ("quality rules", good_documents),
    ("line dedup", without_repeated_lines),
    ("near-duplicate removal", without_near_duplicates),
    ("source mix", mixed),
    ("byte-level BPE", tokenized),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run all stages over the ``documents`` table."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = workspace.materialize(stage(spark, docs, base_dir), workspace.fresh_dir(spark, name.replace(" ", "-")))
    return docs
