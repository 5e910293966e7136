"""Find and collapse stretches of text that repeat themselves back to back.

A *run* is a stretch of words in which words a period apart are equal, at least
two periods long, that no neighbouring word extends. Runs are exactly the
maximal pairs whose distance is no longer than their common words: two
occurrences of the same words, with different words before and after them.

Maximal pairs are enumerated over the suffixes of each text. The suffixes of a
block of texts are sorted together, and intervals of suffixes with a common
beginning are merged from the longest beginning to the shortest. Each interval
keeps its places in lists by the word on their left, so that only places with
different left words are paired. Texts never leave their rows: no shuffle.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coinframe.llm import text_arrays

RUNS = T.ArrayType(T.StructType([T.StructField(name, T.LongType()) for name in ("start", "length", "period")]))


def collapse_runs(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", min_words: int = 12) -> DataFrame:
    """Each document's ``n_words``, ``runs`` and ``collapsed`` text beside its id.

    Words are runs of bytes other than ASCII white space, compared exactly and
    numbered from 0. ``runs`` lists every run of at least ``min_words`` words by
    start, then period, each with its smallest period. ``collapsed`` holds the
    words joined by one space, without those that some run contains after its
    first period.

    Every row comes back once, whatever its id. Null and empty texts have no
    words, no runs and an empty ``collapsed``. Other columns are ignored.
    """
    if min_words < 2:
        raise ValueError(f"a run has at least two words, not {min_words}")
    given = documents.select(F.col(f"`{doc_id}`").alias("id"), F.col(f"`{text}`").alias("text"))
    schema = T.StructType(
        [given.schema["id"], T.StructField("n_words", T.LongType()), T.StructField("runs", RUNS), T.StructField("collapsed", T.StringType())]
    )
    return given.mapInArrow(_collapsed(min_words), schema).withColumnRenamed("id", doc_id)


def run_digests(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", min_words: int = 12) -> DataFrame:
    """Per document the number of its runs, its longest run and digests of both
    results of :func:`collapse_runs`.

    Of equally long runs the first counts, then that with the smaller period;
    without runs its columns are null. ``exponent_milli`` is how many thousandths
    of its period the run is long, rounded down.
    """
    longest = F.expr("array_min(transform(runs, r -> struct(-r.length AS length, r.start, r.period)))")
    listed = F.expr("array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\n')), '')")
    return collapse_runs(documents, doc_id, text, min_words).withColumn("longest", longest).select(
        doc_id,
        F.size("runs").cast("long").alias("n_runs"),
        F.col("longest.start").alias("start"),
        (-F.col("longest.length")).alias("length"),
        F.col("longest.period").alias("period"),
        F.expr("(-1000 * longest.length) div longest.period").alias("exponent_milli"),
        F.sha2(listed.cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )


def _collapsed(min_words: int) -> Callable:
    def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_arrays.blocks(batches, "text"):
            data, offsets = text_arrays.flat(block.column("text"))
            starts, ends, rows = text_arrays.word_spans(data, offsets)
            counts = np.bincount(rows, minlength=len(block))
            firsts = np.concatenate(([0], np.cumsum(counts)))
            runs = find_runs(text_arrays.SpanHasher(data)(starts, ends), rows, min_words)
            begins, lengths, periods = runs.T
            steps = np.zeros(len(starts) + 1, np.int64)
            np.add.at(steps, begins + periods, 1)
            np.add.at(steps, begins + lengths, -1)
            kept = np.cumsum(steps[:-1]) == 0
            run_rows = rows[begins]
            cuts = np.concatenate(([0], np.cumsum(np.bincount(run_rows, minlength=len(block))))).astype(np.int32)
            places = pa.StructArray.from_arrays(
                [pa.array(begins - firsts[run_rows]), pa.array(lengths), pa.array(periods)], names=["start", "length", "period"]
            )
            yield pa.RecordBatch.from_arrays(
                [
                    block.column("id"),
                    pa.array(counts),
                    pa.ListArray.from_arrays(pa.array(cuts), places),
                    text_arrays.join_words(data, starts[kept], ends[kept], rows[kept], len(block)),
                ],
                names=["id", "n_words", "runs", "collapsed"],
            )

    return rows_of


def find_runs(words: np.ndarray, rows: np.ndarray, min_words: int) -> np.ndarray:
    """Start, length and smallest period of every run, by start, then period.

    ``words`` are integers that stand for words, ``rows`` their texts in order.
    """
    # Both places of a pair share half of the least run at least.
    common = -(-min_words // 2)
    chosen = _rows_that_repeat(words, rows, common)
    order, shared = suffix_order(words[chosen], rows[chosen], common)
    words = words[chosen]
    text_starts = np.append(True, np.diff(rows[chosen]) != 0) if len(chosen) else np.zeros(0, bool)
    # Words before a text's first one differ from all others.
    left = np.unique(words, return_inverse=True)[1] if len(words) else words
    left = np.where(text_starts, -1, np.roll(left, 1)) if len(words) else left
    smallest: dict[tuple[int, int], int] = {}
    ends = np.flatnonzero(np.append(shared[1:] < common, True)) + 1 if len(order) else []
    begin = 0
    places, depths, lefts = order.tolist(), shared.tolist(), left[order].tolist()
    for end in ends:
        if end - begin > 1:
            for first, second, length in _maximal_pairs(places[begin:end], depths[begin:end], lefts[begin:end]):
                distance = second - first
                if distance + length >= min_words:
                    key = (first, second + length)
                    smallest[key] = min(distance, smallest.get(key, distance))
        begin = end
    found = np.array([(start, stop - start, period) for (start, stop), period in smallest.items()], np.int64).reshape(-1, 3)
    found = found[np.lexsort((found[:, 2], found[:, 0]))]
    found[:, 0] = chosen[found[:, 0]]
    return found


def _rows_that_repeat(words: np.ndarray, rows: np.ndarray, length: int) -> np.ndarray:
    """Places of the words of those rows that hold some ``length`` words twice."""
    names, inside = text_arrays.sequence_hashes(words.astype(np.uint64), rows, length)
    names, name_rows = names[inside], rows[: len(inside)][inside]
    order = np.lexsort((names, name_rows))
    again = (names[order][1:] == names[order][:-1]) & (name_rows[order][1:] == name_rows[order][:-1])
    return np.flatnonzero(np.isin(rows, name_rows[order][1:][again]))


def suffix_order(words: np.ndarray, rows: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes of the rows that share ``least`` words or more with a neighbour,
    in order, and the number of words that each shares with the one before.

    Suffixes end with their row, and those of different rows share nothing.
    Sorted by prefix doubling: each step sorts only those still undecided.
    """
    size = len(words)
    if not size:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    row_ends = np.searchsorted(rows, rows, "right")
    order = np.lexsort((words, rows))
    new = np.ones(size, bool)
    new[1:] = (words[order][1:] != words[order][:-1]) | (rows[order][1:] != rows[order][:-1])
    ranks = np.empty(size, np.int64)
    ranks[order] = np.maximum.accumulate(np.where(new, np.arange(size), 0))
    levels, width = [ranks], 1
    while True:
        # Places of the order whose suffix has the same rank as a neighbour.
        tied = ~new | np.append(~new[1:], False)
        open_places = np.flatnonzero(tied)
        if not len(open_places):
            break
        suffixes = order[open_places]
        nexts = suffixes + width
        after = np.where(nexts < row_ends[suffixes], ranks[np.minimum(nexts, size - 1)], -1)
        heads = ranks[suffixes]
        sorting = np.lexsort((after, heads))
        suffixes, after, heads = suffixes[sorting], after[sorting], heads[sorting]
        order[open_places] = suffixes
        fresh = np.ones(len(suffixes), bool)
        fresh[1:] = (heads[1:] != heads[:-1]) | (after[1:] != after[:-1])
        new[open_places] = fresh
        ranks = ranks.copy()
        ranks[suffixes] = np.maximum.accumulate(np.where(fresh, open_places, 0))
        levels.append(ranks)
        width *= 2
    shared = np.zeros(size, np.int64)
    a, b = order[:-1].copy(), order[1:].copy()
    limit = row_ends[a]
    together = rows[a] == rows[b]
    for level in range(len(levels) - 1, -1, -1):
        inside = together & (a + (1 << level) <= limit) & (b + (1 << level) <= limit)
        equal = inside.copy()
        equal[inside] = levels[level][a[inside]] == levels[level][b[inside]]
        shared[1:][equal] += 1 << level
        a[equal] += 1 << level
        b[equal] += 1 << level
    near = shared >= least
    near |= np.append(near[1:], False)
    return order[near], np.where(shared[near] >= least, shared[near], 0)


class _Interval:
    """Places whose suffixes share a beginning, in order, also by left word."""

    __slots__ = ("places", "by_left")

    def __init__(self, place: int, left: int):
        self.places = [place]
        self.by_left = {left: [place]}


def _maximal_pairs(places: list[int], shared: list[int], lefts: list[int]) -> Iterator[tuple[int, int, int]]:
    """Maximal pairs no farther apart than the words they share: both places,
    the smaller first, and the number of words.

    The suffixes come in order with the words each shares with the one before.
    """
    stack: list[tuple[int, _Interval]] = []
    for number, place in enumerate(places):
        depth = shared[number] if number else 0
        # Close the intervals that share more than this suffix does.
        while len(stack) > 1 and stack[-1][0] > depth:
            length, upper = stack.pop()
            lower_length, lower = stack.pop()
            yield from _merged(lower, upper, length, stack, lower_length)
        stack.append((depth, _Interval(place, lefts[number])))
    while len(stack) > 1:
        length, upper = stack.pop()
        lower_length, lower = stack.pop()
        yield from _merged(lower, upper, length, stack, lower_length)


def _merged(
    one: _Interval, other: _Interval, length: int, stack: list[tuple[int, _Interval]], depth: int
) -> Iterator[tuple[int, int, int]]:
    """Pairs between two intervals whose suffixes share ``length`` words; their
    union goes on the stack. The places of the smaller one are moved."""
    if len(one.places) < len(other.places):
        one, other = other, one
    for left, moved in other.by_left.items():
        for place in moved:
            low, high = bisect_left(one.places, place - length), bisect_right(one.places, place + length)
            if low == high:
                continue
            if high - low <= len(one.by_left):
                same = one.by_left.get(left, ())
                for met in one.places[low:high]:
                    at = bisect_left(same, met)
                    if at == len(same) or same[at] != met:
                        yield (met, place, length) if met < place else (place, met, length)
            else:
                for other_left, held in one.by_left.items():
                    if other_left != left:
                        for met in held[bisect_left(held, place - length) : bisect_right(held, place + length)]:
                            yield (met, place, length) if met < place else (place, met, length)
    for left, moved in other.by_left.items():
        held = one.by_left.get(left)
        if held is None:
            one.by_left[left] = moved
        else:
            for place in moved:
                insort(held, place)
        for place in moved:
            insort(one.places, place)
    stack.append((depth, one))
