"""Token alignment against a token-by-token reading, on made-up texts."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from coinframe.llm import token_alignment

BYTE_VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PIECE_MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(6)
    parts = ["The quick", " brown fox", "es,", " naïve", " 東京", "\n\n", "   ", "12345", " =====", "🙂", " don't", "<|endoftext|>", "<s>", " Straße"]
    rows = [(i, "".join(draw.choice(parts) for _ in range(draw.randint(1, 60)))) for i in range(60)]
    return [*rows, (100, None), (101, ""), (102, "odd ▁ mark"), (103, "a b " * 3000), (7, rows[3][1]), (None, rows[4][1]), (104, "a\x00b")]


def groups_by_definition(texts):
    """Both id lists of each group of each text."""
    a_model, b_model = Tokenizer.from_file(BYTE_VOCABULARY), sentencepiece.SentencePieceProcessor(model_file=PIECE_MODEL)
    a_model.encode_special_tokens = True
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [byte for byte in range(256) if byte not in printable]
    byte_of = {chr(byte): byte for byte in printable} | {chr(0x100 + i): byte for i, byte in enumerate(others)}

    def piece(number):
        name = b_model.id_to_piece(number)
        return bytes([int(name[3:5], 16)]) if b_model.is_byte(number) else name.replace("▁", " ").encode()

    for _, text in texts:
        whole = f" {text}".encode() if text else b""
        a = [(i, bytes(byte_of[c] for c in a_model.id_to_token(i))) for i in a_model.encode(whole.decode(), add_special_tokens=False).ids]
        b = [(i, piece(i)) for i in b_model.encode(text or "")]
        if not whole or b"".join(t for _, t in a) != whole or b"".join(t for _, t in b) != whole:
            yield []
            continue
        ends = [dict(), dict()]
        for side, tokens in zip(ends, (a, b)):
            at = 0
            for i, token in tokens:
                at += len(token)
                side[at] = i
        groups, begin = [], 0
        for cut in sorted(ends[0].keys() & ends[1].keys()):
            groups.append(tuple([i for end, i in side.items() if begin < end <= cut] for side in ends))
            begin = cut
        yield groups


def test_links_of_all_documents(spark, texts):
    documents = spark.createDataFrame(texts, "doc_id long, text string").withColumn("a", F.lit("x")).withColumn("row", F.lit(1))
    every = list(groups_by_definition(texts))
    links = [[(a, b) for a_ids, b_ids in groups for a in a_ids for b in b_ids] for groups in every]
    counts = Counter(pair for pairs in links for pair in set(pairs))
    highest = {}
    for (a, _), n in counts.items():
        highest[a] = max(n, highest.get(a, 0))
    expected = []
    for (doc, _), groups, pairs in zip(texts, every, links):
        written = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups)
        expected.append((
            doc, sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), len(pairs),
            sum(counts[pair] == highest[pair[0]] for pair in pairs), sum(counts[pair] for pair in pairs),
            hashlib.sha256(written.encode()).hexdigest() if groups else "",
        ))
    found = [tuple(r) for r in token_alignment.linked_pairs(documents, BYTE_VOCABULARY, PIECE_MODEL).collect()]
    assert sorted(found, key=repr) == sorted(expected, key=repr)

    aligned = token_alignment.align(documents, BYTE_VOCABULARY, PIECE_MODEL).collect()
    assert sorted((str(r.doc_id), r.a_ids, r.b_ids, r.a_sizes, r.b_sizes) for r in aligned) == sorted(
        (str(doc), [i for a, _ in groups for i in a], [i for _, b in groups for i in b], [len(a) for a, _ in groups], [len(b) for _, b in groups])
        for (doc, _), groups in zip(texts, every)
    )


@pytest.mark.parametrize("lane_tokens", [1, 2, 7, 1000])
def test_lanes_find_the_same_cuts(lane_tokens):
    draw = np.random.default_rng(lane_tokens)
    for _ in range(200):
        last = int(draw.integers(1, 60))
        a, b = (np.unique(np.append(draw.integers(1, last + 1, draw.integers(0, 40)), last)) for _ in range(2))
        common = np.intersect1d(a, b)
        found = token_alignment.merge_in_lockstep(a, b, lane_tokens)
        assert [side.tolist() for side in found] == [(np.searchsorted(a, common) + 1).tolist(), (np.searchsorted(b, common) + 1).tolist()]


def test_no_rows(spark):
    documents = spark.createDataFrame([], "doc_id long, text string")
    assert token_alignment.linked_pairs(documents, BYTE_VOCABULARY, PIECE_MODEL).collect() == []
