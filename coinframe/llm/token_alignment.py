"""Align the tokens of two tokenizers over the same texts.

Both token sequences spell the same bytes. Offsets at which a token of each
ends cut them into groups; within a group, every token of one is linked with
every token of the other. The cuts are found by merging the two sequences of
token ends, for all texts of a block at once: one numpy vector holds a pointer
into either sequence for every *lane*, and each step moves the pointer that
lies behind. A lane is a stretch of a text, so that a long text does not keep
a block running by itself.

How often an id of one vocabulary meets an id of the other over the whole
corpus then tells good links from accidental ones.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from coinframe.llm import byte_bpe, text_arrays
from coinframe.operators.joins import broadcast_if_small
from coinframe.sources import workspace

LANE_TOKENS = 256
BLOCK_BYTES = 1 << 20
MOST_PAIRS = 2_000_000
"""Id pairs are sent to every task up to this many (about 100 MB), beyond it they are shuffled."""


class ByteTokens(byte_bpe.Encoder):
    """Ids by a byte-level vocabulary in the tokenizers library's JSON format,
    for texts that begin with one more space."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.characters = dict(enumerate(byte_bpe.byte_characters()))
        self._forget()
        bytes_of = {character: byte for byte, character in self.characters.items()}
        spelled = self.tokenizer.get_vocab(with_added_tokens=False)
        self.spellings = [b""] * (max(spelled.values()) + 1)
        for token, number in spelled.items():
            self.spellings[number] = bytes(bytes_of[character] for character in token if character in bytes_of)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        return super().encode([f" {text}" if text else "" for text in texts])


class PieceTokens:
    """Ids by a sentencepiece model, which puts a space before each text itself."""

    def __init__(self, path: str):
        self.model = SentencePieceProcessor(model_file=path)
        self.spellings = [self._spelling(number) for number in range(self.model.get_piece_size())]

    def _spelling(self, number: int) -> bytes:
        piece = self.model.id_to_piece(number)
        return bytes([int(piece[1:-1], 16)]) if self.model.is_byte(number) else piece.replace("▁", " ").encode()

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = self.model.encode(texts, num_threads=1)
        counts = np.array([len(ids) for ids in found], np.int64)
        return np.fromiter((number for ids in found for number in ids), np.int64, counts.sum()), counts


@dataclass(frozen=True)
class Aligned:
    """Tokens of a block of texts and their groups, in order.

    ``a`` and ``b`` are ids, ``a_counts`` and ``b_counts`` their numbers per
    text. Group ``g`` holds ``a[a_cuts[g]:a_cuts[g + 1]]``, likewise ``b``, and
    lies in text ``rows[g]``.
    """

    a: np.ndarray
    b: np.ndarray
    a_counts: np.ndarray
    b_counts: np.ndarray
    a_cuts: np.ndarray
    b_cuts: np.ndarray
    rows: np.ndarray

    def links(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Places of the linked tokens in ``a`` and ``b``, and the text of each link."""
        a_sizes, b_sizes = np.diff(self.a_cuts), np.diff(self.b_cuts)
        counts = a_sizes * b_sizes
        groups = np.repeat(np.arange(len(counts)), counts)
        within = np.arange(len(groups)) - np.repeat(np.cumsum(counts) - counts, counts)
        widths = b_sizes[groups]
        return self.a_cuts[groups] + within // widths, self.b_cuts[groups] + within % widths, self.rows[groups]


class Aligner:
    """Aligns blocks of texts by two tokenizers that can spell every id."""

    def __init__(self, a: ByteTokens | PieceTokens, b: ByteTokens | PieceTokens):
        self.sides = (a, b)
        self.tables = [_spelling_table(side.spellings) for side in self.sides]

    def align(self, column: pa.Array) -> Aligned:
        """Texts whose tokens do not spell a space and the text have no tokens."""
        texts = [text or "" for text in column.to_pylist()]
        encoded = [side.encode(texts) for side in self.sides]
        given = [f" {text}".encode() if text else b"" for text in texts]
        sizes = np.array([len(text) for text in given], np.int64)
        given = np.frombuffer(b"".join(given), np.uint8)
        good = np.ones(len(texts), bool)
        for (ids, counts), table in zip(encoded, self.tables):
            good &= _spells(ids, counts, table, given, sizes)
        kept = [(ids[np.repeat(good, counts)], np.where(good, counts, 0)) for ids, counts in encoded]
        (a, a_counts), (b, b_counts) = kept
        a_ends, b_ends = (np.cumsum(table[1][ids]) for (ids, _), table in zip(kept, self.tables))
        a_stops, b_stops = merge_in_lockstep(a_ends, b_ends)
        rows = np.repeat(np.arange(len(texts)), a_counts)[a_stops - 1]
        return Aligned(a, b, a_counts, b_counts, np.append(0, a_stops), np.append(0, b_stops), rows)


def _spelling_table(spellings: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All spellings in one array, with the length and the start of each."""
    lengths = np.array([len(spelling) for spelling in spellings], np.int64)
    return np.frombuffer(b"".join(spellings), np.uint8), lengths, np.cumsum(lengths) - lengths


def _spells(ids: np.ndarray, counts: np.ndarray, table: tuple, given: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Which texts their tokens spell exactly."""
    letters, lengths, starts = table
    token_rows = np.repeat(np.arange(len(counts)), counts)
    right_size = np.bincount(token_rows, lengths[ids], len(counts)).astype(np.int64) == sizes
    ids = ids[right_size[token_rows]]
    lengths = lengths[ids]
    stops = np.cumsum(lengths)
    spelled = letters[np.repeat(starts[ids] - (stops - lengths), lengths) + np.arange(stops[-1] if len(stops) else 0)]
    wrong = spelled != given[np.repeat(right_size, sizes)]
    rows = np.repeat(np.flatnonzero(right_size), sizes[right_size])
    right_size[np.unique(rows[wrong])] = False
    return right_size


def merge_in_lockstep(a_ends: np.ndarray, b_ends: np.ndarray, lane_tokens: int = LANE_TOKENS) -> tuple[np.ndarray, np.ndarray]:
    """Number of tokens of either sequence up to each common end, in order.

    Both sequences rise and close with the same end. Lanes start every
    ``lane_tokens`` tokens of the first. A lane reports the common ends from its
    start up to the next lane's, and all lanes step together.
    """
    if not len(a_ends):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    a = np.arange(0, len(a_ends), lane_tokens)
    limits = np.append(a_ends[a[1:]], a_ends[-1] + 1)
    b = np.searchsorted(b_ends, a_ends[a])
    cuts = []
    while len(a):
        a_at, b_at = a_ends[a], b_ends[b]
        meet = a_at == b_at
        cuts.append((a[meet], b[meet]))
        a = a + (a_at <= b_at)
        b = b + (b_at <= a_at)
        # Lanes leave the vector once they reach the next one's start.
        going = (a < len(a_ends)) & (b < len(b_ends))
        going[going] = np.maximum(a_ends[a[going]], b_ends[b[going]]) < limits[going]
        if not going.all():
            a, b, limits = a[going], b[going], limits[going]
    a_stops, b_stops = (np.sort(np.concatenate(side)) + 1 for side in zip(*cuts))
    return a_stops, b_stops


def align(documents: DataFrame, byte_vocabulary: str, piece_model: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document's tokens by both tokenizers and the groups that they form.

    Returns the id, ``a_ids`` and ``b_ids``, and how many tokens of each every
    group holds: ``a_sizes`` and ``b_sizes``. Both tokenizers read the text after
    one space. Lists are empty for a null or empty text and for one that a
    tokenizer does not spell exactly. Other columns are ignored.
    """
    lists = {"a_ids": "array<int>", "b_ids": "array<int>", "a_sizes": "array<int>", "b_sizes": "array<int>"}

    def columns(found: Aligned, n_rows: int) -> list[pa.Array]:
        groups = np.bincount(found.rows, minlength=n_rows)
        return [
            _lists(found.a, found.a_counts), _lists(found.b, found.b_counts),
            _lists(np.diff(found.a_cuts), groups), _lists(np.diff(found.b_cuts), groups),
        ]

    given = documents.select(F.col(f"`{doc_id}`").alias("id"), F.col(f"`{text}`").alias("text"))
    return _aligned(given, byte_vocabulary, piece_model, lists, columns).withColumnRenamed("id", doc_id)


def linked_pairs(documents: DataFrame, byte_vocabulary: str, piece_model: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Counts of each document's tokens, groups and links, weighed by the corpus.

    Returns the id, ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``n_best``,
    ``count_sum`` and ``groups_sha256``. The count of an id pair is the number of
    documents in which it is linked. ``n_best`` counts the links whose pair has
    the highest count of all pairs with the same first id, ``count_sum`` adds up
    the counts over all links. The digest is that of the groups written as
    ``a1,a2|b1;a3|b2,b3``, and empty without tokens.

    Every row comes back once; see :func:`align` for texts without tokens. Rows
    with equal ids are documents of their own.
    """
    spark = documents.sparkSession
    kinds = {
        "n_a": "long", "n_b": "long", "n_groups": "long", "n_links": "long", "groups_sha256": "string",
        "a": "array<int>", "b": "array<int>", "times": "array<int>",
    }
    given = documents.select(
        F.struct(F.monotonically_increasing_id().alias("row"), F.col(f"`{doc_id}`").alias("id")).alias("id"),
        F.col(f"`{text}`").alias("text"),
    )
    counted = workspace.materialize(
        _aligned(given, byte_vocabulary, piece_model, kinds, _link_counts).select("id.*", *kinds), workspace.fresh_dir(spark, "linked-tokens")
    )
    pairs = counted.selectExpr("row", "inline(arrays_zip(a, b, times))")
    corpus = workspace.materialize(pairs.groupBy("a", "b").agg(F.count("*").alias("n")), workspace.fresh_dir(spark, "token-pairs"))
    highest = corpus.groupBy("a").agg(F.max("n").alias("highest"))
    pair = F.expr("shiftleft(CAST(a AS BIGINT), 32) + b")
    weighed = corpus.join(highest, "a").select(pair.alias("pair"), "n", (F.col("n") == F.col("highest")).alias("best"))
    weighed = workspace.materialize(weighed, workspace.fresh_dir(spark, "weighed-pairs"))
    sums = (
        pairs.select("row", "times", pair.alias("pair")).join(broadcast_if_small(weighed, MOST_PAIRS), "pair")
        .groupBy("row").agg(F.sum(F.expr("IF(best, times, 0)")).alias("n_best"), F.sum(F.expr("times * n")).alias("count_sum"))
    )
    return counted.drop("a", "b", "times").join(sums, "row", "left").select(
        F.col("id").alias(doc_id), "n_a", "n_b", "n_groups", "n_links",
        *(F.coalesce(name, F.lit(0)).alias(name) for name in ("n_best", "count_sum")), "groups_sha256",
    )


def _aligned(given: DataFrame, byte_vocabulary: str, piece_model: str, kinds: dict[str, str], columns_of: Callable) -> DataFrame:
    """``id`` and what ``columns_of(aligned block, rows)`` makes of the texts."""

    def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # each task has one core
        aligner = Aligner(ByteTokens(byte_vocabulary), PieceTokens(piece_model))
        for block in text_arrays.blocks(batches, "text", BLOCK_BYTES):
            columns = columns_of(aligner.align(block.column("text")), len(block))
            yield pa.RecordBatch.from_arrays([block.column("id"), *columns], names=["id", *kinds])

    schema = f"id {given.schema['id'].dataType.simpleString()}, " + ", ".join(f"{name} {kind}" for name, kind in kinds.items())
    return given.mapInArrow(rows_of, schema)


def _lists(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    cuts = np.concatenate(([0], np.cumsum(counts))).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(cuts), pa.array(values.astype(np.int32)))


def _link_counts(found: Aligned, n_rows: int) -> list[pa.Array]:
    """Numbers per text, the digest of its groups, and its distinct id pairs
    with the number of their links."""
    a_places, b_places, rows = found.links()
    n_links = np.bincount(rows, minlength=n_rows)
    a, b = found.a[a_places].astype(np.int64), found.b[b_places].astype(np.int64)
    order = np.lexsort((b, a, rows)) if len(rows) and max(a.max(), b.max()) >> 20 else np.argsort((rows << 40) + (a << 20) + b)
    a, b, rows = a[order], b[order], rows[order]
    new = np.ones(len(rows), bool)
    new[1:] = (a[1:] != a[:-1]) | (b[1:] != b[:-1]) | (rows[1:] != rows[:-1])
    firsts = np.flatnonzero(new)
    pair_counts = np.bincount(rows[firsts], minlength=n_rows)
    times = np.diff(np.append(firsts, len(rows)))
    groups = np.bincount(found.rows, minlength=n_rows)
    return [
        pa.array(found.a_counts), pa.array(found.b_counts), pa.array(groups), pa.array(n_links), pa.array(_group_digests(found)),
        _lists(a[firsts], pair_counts), _lists(b[firsts], pair_counts), _lists(times, pair_counts),
    ]


def _group_digests(found: Aligned) -> list[str]:
    """SHA-256 of each text's groups written out, without their last separator."""
    a_sizes, b_sizes = np.diff(found.a_cuts), np.diff(found.b_cuts)
    total = len(found.a) + len(found.b)
    ids, marks = np.empty(total, np.int64), np.full(total, ord(","), np.uint8)
    # Within a group the tokens of a come first.
    a_places = np.arange(len(found.a)) + np.repeat(found.b_cuts[:-1], a_sizes)
    b_places = np.arange(len(found.b)) + np.repeat(found.a_cuts[1:], b_sizes)
    ids[a_places], ids[b_places] = found.a, found.b
    marks[a_places[found.a_cuts[1:] - 1]] = ord("|")
    marks[b_places[found.b_cuts[1:] - 1]] = ord(";")
    digits = np.ones(total, np.int64)
    for power in range(1, 10):
        digits += ids >= 10**power
    stops = np.cumsum(digits + 1)
    written = np.empty(stops[-1] if total else 0, np.uint8)
    written[stops - 1] = marks
    for power in range(int(digits.max()) if total else 0):
        has = digits > power
        written[stops[has] - 2 - power] = ord("0") + ids[has] // 10**power % 10
    text_stops = np.append(0, stops)[np.cumsum(found.a_counts + found.b_counts)].tolist()
    view, begin, digests = memoryview(written), 0, []
    for stop in text_stops:
        digests.append(hashlib.sha256(view[begin : stop - 1]).hexdigest() if stop > begin else "")
        begin = stop
    return digests
