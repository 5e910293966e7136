"""The corpus pipeline, stage by stage, on the given documents."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from coinframe.llm import byte_bpe, quality_rules


def test_every_stage_takes_effect(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    before, columns = {r.doc_id: r.text for r in docs.collect()}, docs.columns
    good = {r.doc_id for r in quality_rules.ledger(docs).where(quality_rules.passes("v1")).collect()}
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES):
        if name == "near-duplicate removal":
            # A made-up copy with other line breaks, which line dedup could not see.
            longest = max(before, key=lambda doc: len(before[doc]))
            copy = docs.where(F.col("doc_id") == longest).withColumns({"doc_id": F.lit(10**9), "text": F.translate("text", "\n", " ")})
            docs, before = docs.union(copy), {**before, 10**9: ""}
        docs = stage(spark, docs, sf_small)
        rows = docs.collect()
        if number < 4:
            assert docs.columns == columns
            after = {r.doc_id: r.text for r in rows}
            assert after.keys() <= before.keys()
        if name == "quality rules":
            assert after.keys() == good and 0 < len(good) < len(before)
        elif name == "line dedup":
            assert after.keys() == before.keys() and any(len(after[d]) < len(before[d]) for d in after)
        elif name == "near-duplicate removal":
            assert len(after) == len(rows) and longest in after and 10**9 not in after
        elif name == "source mix":
            assert max(Counter(r.doc_id for r in rows).values()) == 2
        before = after
    spellings = byte_bpe.read_spellings(byte_bpe.ranks_file())
    assert all(b"".join(spellings[i] for i in r.token_ids).decode() == before[r.doc_id] for r in rows)
