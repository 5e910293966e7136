"""Remove passages that an earlier document already holds.

A passage is a run of at least ``window`` words. Reference passages are
gathered into shards by content, each shard becomes a suffix automaton, and
the passages of all documents that could match it are streamed through it for
their matching statistics. Every word inside a match of ``window`` words or
more that also lies in a document of smaller id is removed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from coinframe.llm import text_arrays
from coinframe.llm.repeats import Windows, covered_symbols, recurring
from coinframe.llm.suffix_automaton import SuffixAutomaton

SHARD_WORDS = 100_000
"""Words after which a shard closes at the next change of name."""


def remove_known_passages(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", window: int = 13) -> DataFrame:
    """Documents without the words that an earlier document already holds.

    Words are runs of bytes other than ASCII white space, compared exactly.
    A word goes if some ``window`` consecutive words around it also appear in
    a document with a smaller id; all windows are judged on the input.

    Returns ``doc_id``, ``n_words``, ``n_removed`` and ``kept_text``, the kept
    words joined by one space. A null or empty text gives zeros and an empty
    text. Rows with a null id keep all their words. Equal ids are one document:
    their rows never remove words from each other. Other columns are ignored.
    """
    windows = Windows(length=window, gram=max(1, window // 3), of_words=True)
    found = recurring(documents, doc_id, text, windows, True, lambda passages: _earliest_documents(passages, window))
    return found.mapInArrow(
        _kept_words(windows), f"`{doc_id}` long, n_words long, n_removed long, kept_text string"
    )


def _earliest_documents(passages: DataFrame, window: int) -> DataFrame:
    """Per passage, the smallest document id that holds each of its windows."""
    return (
        passages.select("name", "content", "first_doc", "symbols")
        .repartition("name")
        .sortWithinPartitions("name")
        .mapInArrow(_match_shards(window), "content long, answer binary")
    )


def _match_shards(window: int) -> Callable:
    def answers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _shards(batches):
            automaton = SuffixAutomaton()
            for _, first_doc, words in shard:
                automaton.add(words, first_doc)
            automaton.finish()
            docs = [
                np.array(automaton.earliest(words, window)[window - 1 :], np.int64).tobytes()
                for _, _, words in shard
            ]
            yield pa.RecordBatch.from_arrays(
                [pa.array([content for content, _, _ in shard], pa.int64()), pa.array(docs, pa.binary())],
                names=["content", "answer"],
            )

    return answers


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple[int, int, list[int]]]]:
    """Passages sorted by name, cut into shards; equal names stay together."""
    shard, words_held, last = [], 0, None
    for batch in batches:
        columns = (batch.column(c).to_pylist() for c in ("name", "content", "first_doc", "symbols"))
        for name, content, first_doc, symbols in zip(*columns):
            if words_held >= SHARD_WORDS and name != last:
                yield shard
                shard, words_held = [], 0
            words = np.frombuffer(symbols, np.int64).tolist()
            shard.append((content, first_doc, words))
            words_held += len(words)
            last = name
    if shard:
        yield shard


def _kept_words(windows: Windows) -> Callable:
    def earlier(answer: bytes, doc: int) -> np.ndarray:
        return np.frombuffer(answer, np.int64) < doc

    def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_arrays.blocks(batches, "text"):
            data, offsets, words, removed = covered_symbols(block, windows, earlier)
            rows = len(offsets) - 1
            kept = np.flatnonzero(~removed)
            yield pa.RecordBatch.from_arrays(
                [
                    block.column("doc"),
                    pa.array(np.bincount(words.rows, minlength=rows)),
                    pa.array(np.bincount(words.rows[removed], minlength=rows)),
                    text_arrays.join_words(data, words.starts[kept], words.ends[kept], words.rows[kept], rows),
                ],
                names=["doc", "n_words", "n_removed", "kept_text"],
            )

    return rows_of
