"""Find text windows that recur anywhere in a corpus, without shuffling every window.

A window is a fixed number of consecutive symbols (bytes or words) of one
document. Each window is named by the smallest hash among its short grams, so
equal windows always share that name. Neighbouring windows mostly share it
too: they form a *run*, and only runs are shuffled, about one for every
``(window - gram) / 2`` symbols.

Runs whose name is unique in the corpus hold no recurring window. When all
runs of a name have equal content, every window in them recurs. Only names
with differing contents need a closer look: their distinct contents go, by
name, to a comparison that the caller supplies, which answers per window.
The answers return to the documents by content hash.

Hot passages are safe: equal contents are combined before they are shuffled,
and joins on names and contents can be split by adaptive execution.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinframe.llm import text_arrays
from coinframe.sources import workspace


@dataclass(frozen=True)
class Windows:
    """Windows of ``length`` symbols, named by grams of ``gram`` symbols."""

    length: int
    gram: int
    of_words: bool


@dataclass(frozen=True)
class Symbols:
    """The symbols of a block of texts: byte span and row of each."""

    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray
    values: np.ndarray


@dataclass(frozen=True)
class Runs:
    names: np.ndarray
    contents: np.ndarray
    starts: np.ndarray
    counts: np.ndarray
    rows: np.ndarray
    periodic: np.ndarray


def find_runs(data: np.ndarray, offsets: np.ndarray, windows: Windows) -> tuple[Symbols, Runs]:
    """The runs of one block. ``periodic`` marks runs that can hold the same
    window twice."""
    hasher = text_arrays.SpanHasher(data)
    if windows.of_words:
        starts, ends, rows = text_arrays.word_spans(data, offsets)
        values = hasher(starts, ends)
        grams, _ = text_arrays.sequence_hashes(values, rows, windows.gram)
    else:
        starts = np.arange(len(data))
        ends = starts + 1
        rows = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
        values = data
        grams = hasher.windows(windows.gram) if len(data) >= windows.gram else np.zeros(0, np.uint64)
    symbols = Symbols(starts, ends, rows, values)
    smallest = text_arrays.sliding_minimum(grams, windows.length - windows.gram + 1)
    size = len(smallest)
    if not size:
        none = np.zeros(0, np.int64)
        return symbols, Runs(none.view(np.uint64), none.view(np.uint64), none, none, none, none.astype(bool))
    valid = rows[:size] == rows[windows.length - 1 : windows.length - 1 + size]
    first = np.ones(size, bool)
    first[1:] = (smallest[1:] != smallest[:-1]) | (valid[1:] != valid[:-1]) | (rows[1:size] != rows[: size - 1])
    begins = np.flatnonzero(first)
    stops = np.append(begins[1:], size)
    again = np.zeros(size + 1, np.int64)
    again[1:size] = np.cumsum((grams[: size - 1] == smallest[:-1]) & ~first[1:])
    again[size] = again[size - 1]
    # A name found at a window's first gram and in the next window occurs twice there.
    periodic = again[stops - 1] > again[begins]
    kept = valid[begins]
    begins, stops, periodic = begins[kept], stops[kept], periodic[kept]
    lasts = stops + windows.length - 2
    if windows.of_words:
        contents = _sequence_names(values, begins, lasts + 1)
    else:
        contents = hasher(begins, lasts + 1)
    return symbols, Runs(smallest[begins], contents, begins, stops - begins, rows[begins], periodic)


def _sequence_names(values: np.ndarray, begins: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Hashes of value sequences of any length."""
    count = len(values)
    sums = np.concatenate(
        (np.zeros(1, np.uint64), np.cumsum(values * text_arrays.powers(count), dtype=np.uint64))
    )
    return text_arrays.mix((sums[stops] - sums[begins]) * text_arrays.inverse_powers(count + 1)[begins])


def _run_rows(windows: Windows, doc_id: str, text: str) -> Callable:
    def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_arrays.blocks(batches, text):
            _, runs = find_runs(*text_arrays.flat(block.column(text)), windows)
            ids = block.column(doc_id).to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(runs.names.view(np.int64)),
                    pa.array(runs.contents.view(np.int64)),
                    pa.array(ids[runs.rows].astype(np.int64)),
                    pa.array(runs.periodic),
                ],
                names=["name", "content", "doc", "periodic"],
            )

    return rows_of


def _contents(windows: Windows) -> Callable:
    """Symbols of those runs whose content is in the document's ``open`` list."""

    def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_arrays.blocks(batches, "text"):
            symbols, runs = find_runs(*text_arrays.flat(block.column("text")), windows)
            asked = block.column("open")
            asked_rows = np.repeat(np.arange(len(asked)), np.diff(asked.offsets.to_numpy()))
            picked = np.flatnonzero(
                np.isin(
                    _row_keys(runs.contents, runs.rows),
                    _row_keys(asked.flatten().to_numpy(zero_copy_only=False).view(np.uint64), asked_rows),
                )
            )
            ids = block.column("doc").to_numpy(zero_copy_only=False)
            values, size = symbols.values, symbols.values.itemsize
            begins = runs.starts[picked]
            lengths = runs.counts[picked] + windows.length - 1
            ends = np.concatenate(([0], np.cumsum(lengths)))
            body = values[np.repeat(begins - ends[:-1], lengths) + np.arange(ends[-1])]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(runs.names[picked].view(np.int64)),
                    pa.array(runs.contents[picked].view(np.int64)),
                    pa.array(ids[runs.rows[picked]].astype(np.int64)),
                    pa.Array.from_buffers(
                        pa.large_binary(),
                        len(picked),
                        [None, pa.py_buffer((ends * size).astype(np.int64)), pa.py_buffer(body.tobytes())],
                    ).cast(pa.binary()),
                ],
                names=["name", "content", "doc", "symbols"],
            )

    return rows_of


def _row_keys(contents: np.ndarray, rows: np.ndarray) -> np.ndarray:
    return text_arrays.mix(contents + rows.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def recurring(
    documents: DataFrame,
    doc_id: str,
    text: str,
    windows: Windows,
    earlier_only: bool,
    compare: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Each document's text with the contents of its recurring runs.

    Returns ``doc``, ``text``, and the parallel lists ``contents`` (run content
    hashes) and ``answers``: an empty answer says that every window of the run
    recurs, any other is what ``compare`` returned for that content. With
    ``earlier_only``, a window recurs only if a document of smaller id has it.

    ``compare`` takes rows ``(name, content, first_doc, copies, symbols)``, the distinct
    contents of names that need a closer look, and returns ``(content, answer)``.

    Every input row comes back once, rows with a null id or text included;
    those have no recurring runs.
    """
    texts = documents.select(F.col(doc_id).cast("long").alias("doc"), F.col(text).alias("text"))
    runs = texts.where("doc is not null and text is not null").mapInArrow(
        _run_rows(windows, "doc", "text"), "name long, content long, doc long, periodic boolean"
    )
    names = runs.groupBy("name").agg(
        F.min("doc").alias("first_doc"),
        F.max("doc").alias("last_doc"),
        F.count("*").alias("copies"),
        F.min("content").alias("low"),
        F.max("content").alias("high"),
        F.max("periodic").alias("any_periodic"),
    )
    if earlier_only:
        names = names.where("first_doc < last_doc").select("name", "first_doc", (F.col("low") == F.col("high")).alias("alike"))
        whole = F.col("first_doc") < F.col("doc")
    else:
        names = names.where("copies > 1 or any_periodic").select(
            "name", "first_doc", ((F.col("low") == F.col("high")) & (F.col("copies") > 1)).alias("alike")
        )
        whole = F.lit(True)
    marked = workspace.materialize(
        runs.select("name", "content", "doc").join(names, "name").where(~F.col("alike") | whole).select("content", "doc", "alike"),
        workspace.fresh_dir(documents.sparkSession, "recurring-runs"),
    )
    spread = texts.repartition("doc")
    unsure = marked.where("not alike").distinct()
    asked = spread.join(unsure.groupBy("doc").agg(F.collect_list("content").alias("open")), "doc")
    distinct = (
        asked.mapInArrow(_contents(windows), "name long, content long, doc long, symbols binary")
        .groupBy("name", "content")
        .agg(F.min("doc").alias("first_doc"), F.count("*").alias("copies"), F.first("symbols").alias("symbols"))
    )
    answers = workspace.materialize(compare(distinct), workspace.fresh_dir(documents.sparkSession, "recurring-answers"))
    verdicts = (
        marked.where("alike").distinct().select("doc", "content", F.lit(b"").alias("answer"))
        .unionByName(unsure.join(answers, "content").select("doc", "content", "answer"))
        .groupBy("doc")
        .agg(F.collect_list("content").alias("contents"), F.collect_list("answer").alias("answers"))
    )
    return spread.join(verdicts, "doc", "left")


def covered_symbols(
    block: pa.RecordBatch, windows: Windows, flags_of: Callable[[bytes, int], np.ndarray]
) -> tuple[np.ndarray, np.ndarray, Symbols, np.ndarray]:
    """Bytes, offsets and symbols of a block of :func:`recurring`'s rows, and
    which symbols lie in a recurring window. ``flags_of(answer, doc)`` tells
    which windows of a run recur."""
    data, offsets = text_arrays.flat(block.column("text"))
    symbols, runs = find_runs(data, offsets, windows)
    lists, answers = block.column("contents"), block.column("answers")
    list_rows = np.repeat(np.arange(len(lists)), lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
    known = _row_keys(lists.flatten().to_numpy(zero_copy_only=False).view(np.uint64), list_rows)
    answers = answers.flatten()
    order = np.argsort(known)
    keys = _row_keys(runs.contents, runs.rows)
    at = np.minimum(np.searchsorted(known[order], keys), max(len(order) - 1, 0))
    found = np.flatnonzero(known[order][at] == keys) if len(order) else np.zeros(0, np.int64)
    which = order[at[found]] if len(order) else found
    steps = np.zeros(len(symbols.starts) + 1, np.int64)
    whole = pc.binary_length(answers).to_numpy(zero_copy_only=False)[which] == 0
    full = found[whole]
    np.add.at(steps, runs.starts[full], 1)
    np.add.at(steps, runs.starts[full] + runs.counts[full] + windows.length - 1, -1)
    docs = block.column("doc")
    for run, answer in zip(found[~whole].tolist(), answers.take(pa.array(which[~whole])).to_pylist()):
        starts = runs.starts[run] + np.flatnonzero(flags_of(answer, docs[int(runs.rows[run])].as_py())[: runs.counts[run]])
        np.add.at(steps, starts, 1)
        np.add.at(steps, starts + windows.length, -1)
    return data, offsets, symbols, np.cumsum(steps[:-1]) > 0
