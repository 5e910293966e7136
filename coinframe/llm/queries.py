"""Jobs of ``(spark, base_dir)`` over the corpus tables ``documents``, ``pages``,
``embeddings`` and ``labels``. Each applies one operator of this package to a
whole table and reduces its output to ids, counts and digests."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinframe.llm import (
    byte_bpe, byte_dedup, learned_partitions, line_dedup, minhash_dedup, mixing, ngram_join, passage_dedup, quality_model,
    quality_rules, token_alignment, warc,
)
from coinframe.sources import workspace
from coinframe.sources.tables import read_table

LABELLED_ROWS = 8192


def quality_ledger(spark: SparkSession, base_dir: str) -> DataFrame:
    """Measurements and verdicts of the quality rules for every document."""
    rows = quality_rules.ledger(read_table(spark, base_dir, "documents"))
    return rows.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~quality_rules.passes("base")).alias("base_failed"),
        (quality_rules.passes("base") & quality_rules.passes("v1")).alias("kept"),
        "failed_rules",
    )


def quality_rule_ablation(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each rule of each policy contributes, from a stored ledger."""
    rows = quality_rules.ledger(read_table(spark, base_dir, "documents")).select("failed_rules")
    rows = workspace.materialize(rows, workspace.fresh_dir(spark, "quality-ledger"))
    policies = [quality_rules.ablation(rows, policy).select(F.lit(policy).alias("policy"), "*") for policy in quality_rules.POLICIES]
    return reduce(DataFrame.unionByName, policies)


def mixed_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words that the source mix takes of every document."""
    documents = read_table(spark, base_dir, "documents")
    # Longer texts have the better odds, up to four times those of the shortest.
    preference = F.least(F.lit(4.0), 1 + F.coalesce(F.char_length("text"), F.lit(0)) / 1000)
    drawn = mixing.draw(documents, preference=preference)
    taken = mixing.copies(documents, drawn, preference=preference).withColumn("size", mixing.n_words("document.text"))
    return taken.select("document.doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def known_passages_removed(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every document without passages of earlier ones."""
    kept = passage_dedup.remove_known_passages(read_table(spark, base_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))


def repeated_bytes_removed(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every document without byte strings found elsewhere."""
    kept = byte_dedup.remove_repeated_bytes(read_table(spark, base_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def page_archives(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the pages as WARC archives, read them back and index every capture."""
    pages = read_table(spark, base_dir, "pages")
    # The table has no capture times; ids stand in for them, one second apart.
    captured_at = F.timestamp_seconds(F.lit(1_735_689_600) + F.col("page_id") % 31_536_000)
    folder = warc.write_archives(pages, workspace.fresh_dir(spark, "archives"), captured_at)
    return warc.capture_index(spark, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured_at", "range_no", "place"
    )


def token_digests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Encode every document, decode the ids, and digest both."""
    ranks = byte_bpe.ranks_file()
    encoded = byte_bpe.encode(read_table(spark, base_dir, "documents").select("doc_id", "text"), ranks).drop("text")
    return byte_bpe.decode(encoded, ranks).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def similar_document_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Group of every document, linked by the similarity of four-word n-grams."""
    return ngram_join.similar_groups(read_table(spark, base_dir, "documents"), shingle_words=4, percent=85)


def aligned_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Links between the tokens of two tokenizers over every document."""
    return token_alignment.linked_pairs(
        read_table(spark, base_dir, "documents"), byte_bpe.ranks_file(name="byte_bpe_50k.json"), byte_bpe.ranks_file(name="piece_bpe_32k.model")
    )


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality scores of all documents, learned from two thirds of the labels."""
    documents = read_table(spark, base_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    labels = read_table(spark, base_dir, "labels").where(~held_out & F.col("quality").isNotNull())
    # A fixed random choice of labels, small enough to send to every task.
    chosen = labels.select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "doc_id").limit(LABELLED_ROWS)
    model = quality_model.fit(
        documents.select("doc_id", "text", "n_chars").join(F.broadcast(chosen), "doc_id"), sample_rows=LABELLED_ROWS
    )
    return quality_model.score(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    return learned_partitions.nearest(read_table(spark, base_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate group of every document, on two-word shingles."""
    groups = minhash_dedup.near_duplicates(read_table(spark, base_dir, "documents"), shingle_words=2)
    return groups.select("*", (F.col("doc_id") == F.col("component_id")).alias("kept"))


def repeated_lines_removed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document without lines that repeat or nearly repeat earlier ones."""
    return line_dedup.remove_repeated_lines(read_table(spark, base_dir, "documents"))
