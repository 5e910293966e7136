"""Quality rules evaluated once, stored as bits, and applied by policy.

The ledger holds a document's measurements and one integer whose bit *n* is
set when rule *n* failed. Policies are named sets of rules, so a new version,
or the effect of leaving a rule out, needs the ledger only and never the texts.
Filtering by a policy stores the ledger beside the documents in one pass, so
that the bits decide and texts are never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coinframe.llm import text_arrays
from coinframe.sources import workspace

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_letters", "n_capitals", "n_digits")

RULES: dict[str, str] = {
    "too_few_words": "n_words < 50",
    "repeated_windows": "100 * n_repeat_words > 50 * n_words",
    "many_symbols": "100 * n_symbols > 20 * n_words",
    "repeated_lines": "n_dup_lines >= 3 AND 100 * n_dup_lines > 30 * n_lines",
    "odd_word_length": "word_chars < 2 * n_words OR word_chars > 20 * n_words",
    "mostly_capitals": "n_letters >= 20 AND 100 * n_capitals > 60 * n_letters",
    "mostly_digits": "100 * n_digits > 40 * word_chars",
    "hardly_letters": "word_chars >= 20 AND 100 * n_letters < 10 * word_chars",
}
"""Condition under which each rule fails, in bit order. Append only: bits are stored."""

POLICIES: dict[str, tuple[str, ...]] = {
    "base": ("too_few_words", "repeated_windows"),
    "v1": ("too_few_words", "repeated_windows", "many_symbols", "repeated_lines", "odd_word_length", "mostly_capitals"),
    "v2": ("too_few_words", "repeated_windows", "many_symbols", "repeated_lines", "odd_word_length", "mostly_capitals", "mostly_digits"),
    "latin": tuple(RULES),
}
"""Sets of rules by version. Published ones stay as they are."""

LEDGER = "quality ledger"

_SYMBOLS = np.zeros(256, bool)
_SYMBOLS[list(b"#*$%&|<>")] = True


def ledger(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per input row: ``doc_id``, the measurements and ``failed_rules``.

    ``n_words``: runs of bytes other than ASCII white space. ``word_chars``:
    code points in them. ``n_symbols``: characters ``#*$%&|<>``. ``n_dup_lines``:
    lines with a word that equal an earlier line of the text, of ``n_lines``
    lines with a word. ``n_repeat_words``: words inside a three-word window that
    the text holds twice or more. ``n_letters``, ``n_capitals``, ``n_digits``: those of ASCII.

    A null or empty text measures 0 throughout. Ids are passed on as they are,
    null and repeated ones included. Other columns are ignored.
    """
    measured = documents.select(F.col(doc_id).alias("doc"), F.col(text).alias("text")).mapInArrow(
        _measure, f"doc {documents.schema[doc_id].dataType.simpleString()}, " + ", ".join(f"{m} long" for m in MEASURES)
    )
    return measured.select(F.col("doc").alias(doc_id), *MEASURES, _failed_rules().alias("failed_rules"))


def _failed_rules() -> Column:
    """One bit per rule, from the measurements."""
    bits = [F.when(F.expr(fails), F.lit(1 << bit)).otherwise(0) for bit, fails in enumerate(RULES.values())]
    mask = bits[0]
    for bit in bits[1:]:
        mask = mask.bitwiseOR(bit)
    return mask.cast("long")


def policy_mask(rules: Sequence[str]) -> int:
    """The bits of the rules named."""
    names = list(RULES)
    return sum(1 << names.index(rule) for rule in set(rules))


def passes(policy: str, failed_rules: str = "failed_rules") -> Column:
    """Whether a ledger row fails none of the policy's rules."""
    return F.col(failed_rules).bitwiseAND(F.lit(policy_mask(POLICIES[policy]))) == 0


def ablation(rows: DataFrame, policy: str) -> DataFrame:
    """What each rule of a policy contributes, from the ledger alone.

    One row per rule: ``rule``, ``failed`` (documents that fail it) and
    ``only_this`` (documents that the policy would keep without it). An empty
    ledger gives zeros.
    """
    mask = policy_mask(POLICIES[policy])
    sums = []
    for rule in POLICIES[policy]:
        bit = policy_mask([rule])
        within = F.col("failed_rules").bitwiseAND(F.lit(mask))
        sums.append(
            F.struct(
                F.lit(rule).alias("rule"),
                F.count_if(within.bitwiseAND(F.lit(bit)) != 0).alias("failed"),
                F.count_if(within == bit).alias("only_this"),
            )
        )
    return rows.agg(F.array(*sums).alias("rules")).select(F.explode("rules").alias("r")).select("r.*")


def judged(documents: DataFrame, folder: str, text: str = "text") -> DataFrame:
    """The documents with their ledger in a struct column, ``LEDGER``, stored in
    ``folder`` (replacing it) and read back.

    Texts are measured where they are read. Policies and ablations read the
    ledger's columns only: ``stored.select(f"`{LEDGER}`.*")``.
    """
    kept = [F.col(f"`{name}`") for name in documents.columns if name != LEDGER]
    rows = documents.select(F.struct(*kept).alias("document"), _measures_of(F.col(f"`{text}`")).alias("measured"))
    rows = rows.select("document", "measured.*").select("document", F.struct(*MEASURES, _failed_rules().alias("failed_rules")).alias(LEDGER))
    return workspace.materialize(rows.select("document.*", LEDGER), folder)


def keep_good(documents: DataFrame, policy: str = "v1", text: str = "text", folder: str | None = None) -> DataFrame:
    """The documents that pass a policy, columns unchanged.

    The ledger is stored once, in ``folder`` or a new shared one, and its bits
    decide. Null and empty texts have too few words and go; repeated rows are
    judged alike.
    """
    stored = judged(documents, folder or workspace.fresh_dir(documents.sparkSession, "quality-ledger"), text)
    return stored.where(passes(policy, f"`{LEDGER}`.failed_rules")).select(*[F.col(f"`{name}`") for name in documents.columns])


def _measures_of(text: Column) -> Column:
    from pyspark.sql.functions import arrow_udf

    @arrow_udf("struct<" + ", ".join(f"{m}: long" for m in MEASURES) + ">")
    def measure(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in texts:
            parts = [
                pa.StructArray.from_arrays(measures(block.column("text")), names=list(MEASURES))
                for block in text_arrays.blocks([pa.RecordBatch.from_arrays([column], names=["text"])], "text")
            ]
            yield pa.concat_arrays(parts) if parts else pa.array([], pa.struct([(m, pa.int64()) for m in MEASURES]))

    return measure(text)


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in text_arrays.blocks(batches, "text"):
        yield pa.RecordBatch.from_arrays([block.column("doc"), *measures(block.column("text"))], names=["doc", *MEASURES])


def measures(texts: pa.Array) -> list[pa.Array]:
    """The measurements of a block of texts, in the order of ``MEASURES``."""
    data, offsets = text_arrays.flat(texts)
    rows = len(offsets) - 1
    starts, ends, word_rows = text_arrays.word_spans(data, offsets)
    n_words = np.bincount(word_rows, minlength=rows)
    hasher = text_arrays.SpanHasher(data)

    windows, inside = text_arrays.sequence_hashes(hasher(starts, ends), word_rows, 3)
    begins = np.flatnonzero(inside)
    repeated = begins[_repeats(windows[begins], word_rows[begins], earlier_stays=False)]
    in_repeat = np.zeros(len(starts), bool)
    for shift in range(3):
        in_repeat[repeated + shift] = True

    # Lines with a word: those in which a word starts after the last line break.
    breaks = np.union1d(np.flatnonzero(data == 0x0A) + 1, offsets[:-1])
    line_of_word = np.searchsorted(breaks, starts, "right") - 1
    lines = np.unique(line_of_word)
    line_starts = breaks[lines]
    line_rows = np.searchsorted(offsets, line_starts, "right") - 1
    stops = np.append(breaks, len(data) + 1)[lines + 1]
    row_ends = offsets[line_rows + 1] if len(lines) else stops
    # The next line begins one byte after the break; the last line ends with its row.
    line_ends = np.where(stops > row_ends, row_ends, np.where(stops == row_ends, row_ends - (data[np.minimum(row_ends, len(data)) - 1] == 0x0A), stops - 1)) if len(lines) else stops
    line_hashes = hasher(line_starts, line_ends)
    duplicate = _repeats(line_hashes, line_rows, earlier_stays=True)

    lower = data | 0x20
    letters = (lower >= ord("a")) & (lower <= ord("z")) & (data < 0x80)
    characters = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
    return [
        pa.array(values.astype(np.int64))
        for values in (
            n_words,
            np.bincount(word_rows, characters[ends] - characters[starts], minlength=rows),
            text_arrays.row_sums(_SYMBOLS[data], offsets),
            np.bincount(line_rows[duplicate], minlength=rows),
            np.bincount(word_rows[in_repeat], minlength=rows),
            np.bincount(line_rows, minlength=rows),
            text_arrays.row_sums(letters, offsets),
            text_arrays.row_sums(letters & (data < ord("a")), offsets),
            text_arrays.row_sums((data >= ord("0")) & (data <= ord("9")), offsets),
        )
    ]


def _repeats(hashes: np.ndarray, rows: np.ndarray, earlier_stays: bool) -> np.ndarray:
    """Indices of values that their row holds more than once; without the
    first of each if ``earlier_stays``."""
    keys = text_arrays.mix(hashes + rows.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(keys, kind="stable")
    equal = keys[order][1:] == keys[order][:-1]
    flags = np.zeros(len(keys), bool)
    flags[1:] = equal
    if not earlier_stays:
        flags[:-1] |= equal
    return order[flags]
