"""Remove byte strings that occur more than once in a corpus, by sorting suffixes.

Only suffixes that could recur are sorted: those of passages whose name, the
hash of a leading token, is shared by differing passages. Sampled splitters
range-partition them by that token, each range sorts its suffixes by multikey
quicksort, and neighbours in the order are compared. Splitters fall between
tokens, so equal suffixes never lie on both sides of a boundary.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from coinframe.llm import text_arrays
from coinframe.llm.repeats import Windows, covered_symbols, recurring

RANGE_BYTES = 1 << 18
"""Bytes of passages sorted together; a range closes at the next change of name.
Sorting takes up to 300 bytes of memory for each."""


def remove_repeated_bytes(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = 200) -> DataFrame:
    """Documents without the bytes covered by any ``length``-byte string that
    also starts elsewhere, in the same document or another. No string crosses
    documents; all are judged on the input, so every copy goes.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed
    runs) and ``kept`` (the remaining bytes, which may cut a character). A null
    text counts as empty. Rows with a null id are returned whole and are not
    compared; repeated rows are copies like any other. Other columns are ignored.
    """
    windows = Windows(length=length, gram=max(1, min(32, length // 4)), of_words=False)
    found = recurring(documents, doc_id, text, windows, False, lambda passages: _repeated_suffixes(passages, length))
    return found.mapInArrow(
        _kept_bytes(windows), f"`{doc_id}` long, n_bytes long, n_removed long, n_spans long, kept binary"
    )


def _repeated_suffixes(passages: DataFrame, length: int) -> DataFrame:
    """Per passage, a flag for each of its windows that also starts elsewhere."""
    return (
        passages.select("name", "content", "copies", "symbols")
        .repartitionByRange("name")
        .sortWithinPartitions("name")
        .mapInArrow(_sort_ranges(length), "content long, answer binary")
    )


def multikey_groups(keys: list[np.ndarray]) -> np.ndarray:
    """Flags of the items whose whole key equals another item's.

    ``keys`` holds one array per key character. Items are sorted by the first
    character; only runs of ties go on to the next one.
    """
    tied = np.arange(len(keys[0]))
    groups = np.zeros(len(tied), np.int64)
    for key in keys:
        order = np.lexsort((key[tied], groups)) if groups.any() else np.argsort(key[tied], kind="stable")
        tied, groups = tied[order], groups[order]
        new = np.ones(len(tied) + 1, bool)
        new[1:-1] = (key[tied][1:] != key[tied][:-1]) | (groups[1:] != groups[:-1])
        shared = ~(new[:-1] & new[1:])
        groups = np.cumsum(new[:-1])[shared]
        tied = tied[shared]
    flags = np.zeros(len(keys[0]), bool)
    flags[tied] = True
    return flags


def _sort_ranges(length: int) -> Callable:
    half = length // 2

    def answers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _ranges(batches):
            data, offsets = text_arrays.flat(part.column("symbols"))
            counts = np.diff(offsets) - length + 1
            ends = np.cumsum(counts)
            starts = np.repeat(offsets[:-1] - (ends - counts), counts) + np.arange(ends[-1])
            hasher = text_arrays.SpanHasher(data)
            repeated = multikey_groups([hasher(starts, starts + half), hasher(starts + half, starts + length)])
            repeated |= np.repeat(part.column("copies").to_numpy() > 1, counts)
            yield pa.RecordBatch.from_arrays(
                [part.column("content"), text_arrays.unflat(repeated.view(np.uint8), counts, pa.binary())],
                names=["content", "answer"],
            )

    return answers


def _ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Passages sorted by name in pieces that keep equal names together."""
    held, size = [], 0
    for batch in batches:
        for piece in text_arrays.blocks([batch], "symbols", RANGE_BYTES):
            names = piece.column("name").to_numpy()
            if size >= RANGE_BYTES:
                last = held[-1].column("name")[-1].as_py()
                cut = int(np.searchsorted(names, last, "right"))
                held.append(piece.slice(0, cut))
                if cut == len(names):
                    continue
                yield pa.concat_batches(held)
                held, size, piece = [], 0, piece.slice(cut)
            held.append(piece)
            size += piece.column("symbols").nbytes
    if held:
        yield pa.concat_batches(held)


def _kept_bytes(windows: Windows) -> Callable:
    def flags(answer: bytes, doc: int) -> np.ndarray:
        return np.frombuffer(answer, np.uint8)

    def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_arrays.blocks(batches, "text"):
            data, offsets, symbols, removed = covered_symbols(block, windows, flags)
            begins = removed.copy()
            begins[1:] &= ~removed[:-1] | (symbols.rows[1:] != symbols.rows[:-1])
            sizes, gone = np.diff(offsets), text_arrays.row_sums(removed, offsets)
            yield pa.RecordBatch.from_arrays(
                [
                    block.column("doc"),
                    pa.array(sizes),
                    pa.array(gone),
                    pa.array(text_arrays.row_sums(begins, offsets)),
                    text_arrays.unflat(data[~removed], sizes - gone, pa.binary()),
                ],
                names=["doc", "n_bytes", "n_removed", "n_spans", "kept"],
            )

    return rows_of
