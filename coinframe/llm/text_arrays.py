"""Texts of Arrow batches as flat numpy arrays.

A block of texts is one byte array plus row offsets, so words, lines, n-grams
and their 64-bit hashes are found by whole-array operations instead of a
Python step per word. Null texts count as empty.

Hashes of byte spans are polynomials modulo the prime 2**61 - 1, which no
pattern of bytes can cancel out as it can modulo a power of two. Those of short
word sequences are polynomials modulo 2**64 over the words' hashes. A bit mixer
finishes both. They depend on the content alone, never on the process, the
batch or the row.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 19
"""Text worked on at once. Working arrays take up to a few hundred bytes for each of its bytes."""

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_GAPS = np.zeros(256, bool)
_GAPS[[0x20, *range(0x09, 0x0E)]] = True


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits (one-to-one)."""
    values = values ^ (values >> np.uint64(32))
    values *= np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    values *= np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    return values


_BYTE_VALUES = np.arange(1, 257, dtype=np.uint64)
_FOLDED_VALUES = _BYTE_VALUES.copy()
_FOLDED_VALUES[ord("A") : ord("Z") + 1] = _BYTE_VALUES[ord("a") : ord("z") + 1]


def blocks(batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows of about ``max_bytes`` of text, a longer
    text alone in its run, so that working memory follows the longest text and
    not the batch size."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all rows, and the ``n + 1`` offsets at which rows begin and end."""
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def row_sums(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of ``flags`` within each row."""
    sums = np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))
    return sums[offsets[1:]] - sums[offsets[:-1]]


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and row of every word: runs of bytes other than space,
    tab, line feed, vertical tab, form feed and carriage return."""
    if not len(data):
        return (np.zeros(0, np.int64),) * 3
    inside = ~_GAPS[data]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    firsts = offsets[:-1][offsets[:-1] < offsets[1:]]
    starts[firsts] = inside[firsts]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    lasts = firsts[1:] - 1
    ends[lasts] = inside[lasts]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return starts, ends, np.searchsorted(offsets, starts, "right") - 1


class SpanHasher:
    """Hashes of any byte spans of one block, each in constant time."""

    def __init__(self, data: np.ndarray, fold_case: bool = False):
        """``fold_case`` reads A-Z as a-z."""
        values = (_FOLDED_VALUES if fold_case else _BYTE_VALUES)[data]
        # The powers' lower and upper bits are summed apart, so that no sum of a span overflows.
        self._sums = []
        for half in _span_powers(len(data))[:2]:
            sums = np.zeros(len(data) + 1, np.uint64)
            np.cumsum(values * half[: len(data)], out=sums[1:])
            self._sums.append(sums)

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        found, begins = np.zeros(len(starts), np.uint64), starts
        while True:
            stops = np.minimum(ends, begins + _LONGEST_SUM)
            low, high = (sums[stops] - sums[begins] for sums in self._sums)
            found = _residue(found + _joined(low, high))
            if np.array_equal(stops, ends):
                return mix(_product(found, _span_powers(len(self._sums[0]))[2][starts]))
            begins = stops

    def windows(self, length: int) -> np.ndarray:
        """Hashes of all spans of ``length`` bytes, in order of their start."""
        low, high = (sums[length:] - sums[:-length] for sums in self._sums)
        return mix(_product(_joined(low, high), _span_powers(len(self._sums[0]))[2][: len(low)]))


_PRIME = np.uint64(2**61 - 1)
_LOW_BITS, _HIGH_BITS, _PRIME_BITS = np.uint64(31), np.uint64(30), np.uint64(61)
_LOW_MASK, _HIGH_MASK = np.uint64(2**31 - 1), np.uint64(2**30 - 1)
_LONGEST_SUM = 1 << 24
_SPAN_BASE = 0x15A3C96B7D28E4F1
_span_tables: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []


def _residue(values: np.ndarray) -> np.ndarray:
    """``values`` modulo the prime."""
    values = (values & _PRIME) + (values >> _PRIME_BITS)
    return np.where(values >= _PRIME, values - _PRIME, values)


def _joined(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """``high * 2**31 + low`` modulo the prime."""
    return _residue((high >> _HIGH_BITS) + ((high & _HIGH_MASK) << _LOW_BITS) + _residue(low))


def _product(a: np.ndarray, b: np.ndarray | np.uint64) -> np.ndarray:
    """Products of residues modulo the prime."""
    a_low, a_high, b_low, b_high = a & _LOW_MASK, a >> _LOW_BITS, b & _LOW_MASK, b >> _LOW_BITS
    middle = a_high * b_low
    middle += a_low * b_high
    a_low *= b_low
    a_low += (a_high * b_high) << np.uint64(1)
    a_low += middle >> _HIGH_BITS
    a_low += (middle & _HIGH_MASK) << _LOW_BITS
    return _residue(a_low)


def _span_powers(count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lower and upper bits of at least ``count`` powers of the span hashes' base,
    and the inverses of the powers."""
    if _span_tables and len(_span_tables[0][0]) >= count:
        return _span_tables[0]
    tables = []
    for base in (_SPAN_BASE, pow(_SPAN_BASE, -1, 2**61 - 1)):
        table = np.ones(1, np.uint64)
        while len(table) < max(count, BLOCK_BYTES + 4096):
            table = np.concatenate((table, _product(table, np.uint64(pow(base, len(table), 2**61 - 1)))))
        tables.append(table)
    found = (tables[0] & _LOW_MASK, tables[0] >> _LOW_BITS, tables[1])
    if len(found[0]) <= 4 * BLOCK_BYTES:  # a longer one serves its long text alone
        _span_tables[:] = [found]
    return found


_power_tables: dict[int, np.ndarray] = {}


def _powers(base: int, count: int) -> np.ndarray:
    table = _power_tables.get(base)
    if table is None or len(table) < count:
        table = np.full(max(count, BLOCK_BYTES + 4096), base, np.uint64)
        table[0] = 1
        table = np.cumprod(table, dtype=np.uint64)
        if len(table) <= 4 * BLOCK_BYTES:  # a longer one serves its long text alone
            _power_tables[base] = table
    return table[:count]


def powers(count: int) -> np.ndarray:
    """The first ``count`` powers of the hash base."""
    return _powers(_BASE, count)


def inverse_powers(count: int) -> np.ndarray:
    """Their inverses modulo 2**64."""
    return _powers(_BASE_INVERSE, count)


def sequence_hashes(values: np.ndarray, rows: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``length`` consecutive values, and which of them lie
    within one row."""
    count = len(values) - length + 1
    if count <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, bool)
    found = values[:count].copy()
    for shift in range(1, length):
        found *= np.uint64(_BASE)
        found += values[shift : shift + count]
    return mix(found), rows[:count] == rows[length - 1 :]


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of every ``width`` consecutive values."""
    span = 1
    while span * 2 <= width:
        values = np.minimum(values[:-span], values[span:]) if len(values) > span else values[:0]
        span *= 2
    rest = width - span
    if rest:
        values = np.minimum(values[:-rest], values[rest:]) if len(values) > rest else values[:0]
    return values


def unflat(data: np.ndarray, sizes: np.ndarray, kind: pa.DataType) -> pa.Array:
    """Rows of ``sizes`` bytes each, cut from one byte array."""
    ends = np.concatenate(([0], np.cumsum(sizes))).astype(np.int32)
    return pa.Array.from_buffers(kind, len(sizes), [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(data))])


def join_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, rows: np.ndarray, n_rows: int) -> pa.Array:
    """The words of each row joined by one space."""
    # Each word is copied with one space after it; a row's last space goes.
    lengths = ends - starts + 1
    stops = np.cumsum(lengths)
    padded = np.append(data, np.uint8(0x20))
    body = padded[np.repeat(starts - (stops - lengths), lengths) + np.arange(stops[-1] if len(stops) else 0)]
    body[stops - 1] = 0x20
    last = np.ones(len(starts), bool)
    last[:-1] = rows[1:] != rows[:-1]
    body = np.delete(body, stops[last] - 1)
    return unflat(body, np.bincount(rows, lengths - last, minlength=n_rows).astype(np.int64), pa.string())
