"""Byte-level BPE encoding and decoding of whole texts in Arrow batches.

The vocabulary is a ranks file: one base64 byte string and its id per line. The
tokenizers library works on characters, so every byte stands as one printable
character, by the usual byte-to-character table. Decoding reverses that table
and joins bytes before it reads characters, since one character may be spread
over several ids.

Most of a corpus repeats a small set of spaced words. Texts are therefore cut
where white space always ends a piece of the split pattern, and each worker
encodes a distinct chunk once while it remembers it.
"""

from __future__ import annotations

import base64
import os
import re
from array import array
from collections.abc import Callable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

from coinframe.llm import text_arrays

SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
WHITE_SPACE = r"\t-\r \x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000"
LATIN = "A-Za-z\u00C0-\u00D6\u00D8-\u00F6\u00F8-\u024F"
REMEMBERED_CHUNKS = 300_000
BLOCK_BYTES = 1 << 18
"""Text encoded at once. Its chunks take up to a hundred times its size."""


def ranks_file(folder: str | None = None, name: str = "byte_bpe_50k.tiktoken") -> str:
    """Path of a ranks file; the folder defaults to the environment's TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def byte_characters() -> list[str]:
    """The printable character that stands for each byte: itself where it is
    printable, else the next free one from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    free = iter(range(0x100, 0x200))
    return [chr(byte if byte in printable else next(free)) for byte in range(256)]


def read_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


def read_spellings(path: str) -> list[bytes]:
    """The bytes of every id: its characters in the tokenizers library's
    vocabulary, each read back through the byte table."""
    characters = byte_characters()
    byte_of = {character: byte for byte, character in enumerate(characters)}
    vocabulary = {"".join(characters[byte] for byte in token): rank for token, rank in read_ranks(path).items()}
    spellings = [b""] * (max(vocabulary.values()) + 1)
    for token, rank in vocabulary.items():
        spellings[rank] = bytes(byte_of[character] for character in token)
    return spellings


def build_tokenizer(ranks: dict[bytes, int]) -> Tokenizer:
    """A tokenizer that merges by rank, without special tokens.

    Each token of several bytes was made by one merge: of the two parts that
    it falls into when only lower ranks are merged.
    """
    characters = byte_characters()
    spell = lambda token: "".join(characters[byte] for byte in token)
    merges = []
    for token, rank in sorted(ranks.items(), key=lambda item: item[1]):
        if len(token) > 1:
            left, right = _last_merge(token, rank, ranks)
            merges.append((spell(left), spell(right)))
    tokenizer = Tokenizer(models.BPE({spell(token): rank for token, rank in ranks.items()}, merges))
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
        [
            pre_tokenizers.Split(Regex(SPLIT_PATTERN), "isolated"),
            pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False),
        ]
    )
    return tokenizer


def _last_merge(token: bytes, below: int, ranks: dict[bytes, int]) -> tuple[bytes, bytes]:
    parts = [token[i : i + 1] for i in range(len(token))]
    while len(parts) > 2:
        found = [ranks.get(parts[i] + parts[i + 1], below) for i in range(len(parts) - 1)]
        at = min(range(len(found)), key=found.__getitem__)
        parts[at : at + 2] = [parts[at] + parts[at + 1]]
    return parts[0], parts[1]


class Encoder:
    """Ids of texts, remembering the chunks it has met."""

    # A Latin word ends its piece before white space and common punctuation.
    _plain = re.compile(f" ?[{LATIN}]+").fullmatch
    _chunks = re.compile(f" ?[{LATIN}]+(?=[{WHITE_SPACE}.,;:!?]|$)| ?[^{WHITE_SPACE}]+|[{WHITE_SPACE}]+(?![^{WHITE_SPACE}])|[{WHITE_SPACE}]").findall

    def __init__(self, path: str):
        self.tokenizer = build_tokenizer(read_ranks(path))
        self.characters = dict(enumerate(byte_characters()))
        self._forget()

    def _forget(self) -> None:
        self.codes: dict[str, int] = {}
        self.ids = np.zeros(1 << 20, np.int32)
        self.ends = array("q", [0])
        self.size = 0

    def _learn(self, chunks: list[str]) -> None:
        new: list[int] = []
        pieces, merge, characters = self._plain, self.tokenizer.model.tokenize, self.characters
        for chunk in chunks:
            if pieces(chunk):  # one piece: its bytes, as characters, go straight to the merges
                new += [token.id for token in merge(chunk.encode().decode("latin-1").translate(characters))]
            else:
                new += self.tokenizer.encode(chunk, add_special_tokens=False).ids
            self.ends.append(self.size + len(new))
        self.codes.update(zip(chunks, range(len(self.codes), len(self.codes) + len(chunks))))
        if self.size + len(new) > len(self.ids):
            self.ids = np.concatenate((self.ids, np.zeros(len(self.ids) + len(new), np.int32)))
        self.ids[self.size : self.size + len(new)] = new
        self.size += len(new)

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """All ids in one array, and the number of ids of each text."""
        if len(self.codes) > REMEMBERED_CHUNKS:
            self._forget()
        chunks, counts = [], []
        for text in texts:
            found = self._chunks(text or "")
            chunks += found
            counts.append(len(found))
        codes = self.codes
        found = np.fromiter(map(codes.get, chunks, repeat(-1)), np.int64, len(chunks))
        unknown = np.flatnonzero(found < 0).tolist()
        if unknown:
            self._learn(list(dict.fromkeys(chunks[i] for i in unknown)))
            found[unknown] = [codes[chunks[i]] for i in unknown]
        ends = np.frombuffer(self.ends, np.int64).copy()
        lengths = ends[found + 1] - ends[found]
        stops = np.cumsum(lengths)
        ids = self.ids[np.repeat(ends[found] - (stops - lengths), lengths) + np.arange(stops[-1] if len(stops) else 0)]
        upto = np.concatenate(([0], stops))[np.concatenate(([0], np.cumsum(counts)))]
        return ids, np.diff(upto)


class Decoder:
    """Bytes of ids, each read back through the byte table."""

    def __init__(self, path: str):
        tokens = read_spellings(path)
        self.ends = np.cumsum([0, *map(len, tokens)])
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)

    def decode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of all ids joined, and where each id's end."""
        lengths = self.ends[ids + 1] - self.ends[ids]
        stops = np.cumsum(lengths)
        return self.bytes[np.repeat(self.ends[ids] - (stops - lengths), lengths) + np.arange(stops[-1] if len(stops) else 0)], stops


def encode(
    documents: DataFrame, path: str, text: str = "text", ids: str = "token_ids", ends: str | None = None, confirm: bool = False
) -> DataFrame:
    """Add the token ids of ``text`` as ``array<int>``.

    With ``ends``, a second list of that name says at which byte of the text
    each token ends; the next one starts there. ``confirm`` decodes the ids again
    and fails if they do not give back the texts. Whole texts are encoded, however
    long. A null or empty text has empty lists. All columns of the input stay;
    those already named as the new ones are replaced.
    """

    def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # each task has one core
        encoder = Encoder(path)
        decoder = Decoder(path) if ends or confirm else None
        for block in text_arrays.blocks(batches, "text", BLOCK_BYTES):
            found, counts = encoder.encode(block.column("text").to_pylist())
            cuts = np.concatenate(([0], np.cumsum(counts))).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(cuts), pa.array(found))
            if decoder:
                spelled, stops = decoder.decode(found)
                if confirm and not np.array_equal(spelled, text_arrays.flat(block.column("text"))[0]):
                    raise ValueError("token ids do not decode to their texts")
            if ends:
                upto = np.concatenate(([0], stops))
                places = (upto[1:] - np.repeat(upto[cuts[:-1]], counts)).astype(np.int32)
                lists = pa.StructArray.from_arrays([lists, pa.ListArray.from_arrays(pa.array(cuts), pa.array(places))], names=["ids", "ends"])
            yield pa.RecordBatch.from_arrays([block.column("document"), lists], names=["document", "ids"])

    if not ends:
        return _beside(documents, text, "text", rows_of, ids, "array<int>")
    kept = [name for name in documents.columns if name not in (ids, ends)]
    both = "token ids and ends"
    found = _beside(documents, text, "text", rows_of, both, "struct<ids:array<int>,ends:array<int>>")
    return found.select(*[F.col(f"`{name}`") for name in kept], F.col(f"`{both}`.ids").alias(ids), F.col(f"`{both}`.ends").alias(ends))


def decode(documents: DataFrame, path: str, ids: str = "token_ids", data: str = "decoded") -> DataFrame:
    """Add the bytes that the token ids stand for as ``binary``; cast to string
    to read them as UTF-8.

    Ids are joined as bytes first, so characters split over ids come back
    whole. A null list gives empty bytes; an unknown id is an error.
    """

    def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = Decoder(path)
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                block = batch.slice(start, 256)
                lists = block.column("ids")
                counts = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
                body, stops = decoder.decode(lists.flatten().to_numpy(zero_copy_only=False))
                sizes = np.diff(np.concatenate(([0], stops))[np.concatenate(([0], np.cumsum(counts)))])
                yield pa.RecordBatch.from_arrays(
                    [block.column("document"), text_arrays.unflat(body, sizes, pa.binary())], names=["document", "data"]
                )

    return _beside(documents, ids, "ids", rows_of, data, "binary")


def _beside(documents: DataFrame, given: str, name: str, rows_of: Callable, result: str, kind: str) -> DataFrame:
    """Run ``rows_of`` over one column and put its result beside the others."""
    rest: list[Column] = [F.col(f"`{c}`") for c in documents.columns if c != result]
    rows = documents.select(F.struct(*rest).alias("document"), F.col(given).alias(name))
    schema = f"document {rows.schema['document'].dataType.simpleString()}, result {kind}"

    def renamed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (batch.rename_columns(["document", "result"]) for batch in rows_of(batches))

    return rows.mapInArrow(renamed, schema).select("document.*", F.col("result").alias(result))
