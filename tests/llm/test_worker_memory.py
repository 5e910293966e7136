"""Memory that a task's arrays take, on made-up texts larger than one block."""

from __future__ import annotations

import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from coinframe.llm import byte_bpe, byte_dedup, ngram_join, text_arrays

MOST_BYTES = 100 << 20


@pytest.fixture(scope="module")
def texts() -> pa.Array:
    draw = random.Random(3)
    words = ["".join(draw.choices("abcdefghij", k=draw.randint(2, 9))) for _ in range(5000)]
    return pa.array([" ".join(draw.choices(words, k=500)) for _ in range(1600)])


def peak_bytes(work) -> int:
    text_arrays._span_tables.clear()
    tracemalloc.start()
    try:
        for _ in work():
            pass
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_sorting_passages(texts):
    count = pa.array(np.arange(len(texts)))
    passages = pa.RecordBatch.from_arrays([count, count, pa.array(np.ones(len(texts), np.int64)), texts.cast(pa.binary())], names=["name", "content", "copies", "symbols"])
    assert peak_bytes(lambda: byte_dedup._sort_ranges(200)([passages])) < MOST_BYTES


def test_ngram_prefixes(texts):
    documents = pa.RecordBatch.from_arrays([pa.array(np.arange(len(texts))), texts], names=["doc", "text"])
    counts = np.ones(ngram_join.COUNTERS, np.int64)
    assert peak_bytes(lambda: ngram_join._prefixes(4, 85, counts)([documents])) < MOST_BYTES


def test_token_ids(texts):
    encoder = byte_bpe.Encoder(byte_bpe.ranks_file())
    documents = pa.RecordBatch.from_arrays([texts], names=["text"])
    blocks = lambda: text_arrays.blocks([documents], "text", byte_bpe.BLOCK_BYTES)
    assert peak_bytes(lambda: (encoder.encode(block.column("text").to_pylist()) for block in blocks())) < MOST_BYTES // 4
