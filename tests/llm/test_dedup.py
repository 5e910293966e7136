"""Deduplication operators against brute force, on small made-up texts."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from coinframe.llm import byte_dedup, components, line_dedup, minhash_dedup, passage_dedup

SCHEMA = "doc_id long, text string"


def by_id(rows):
    return sorted((tuple(r) for r in rows), key=lambda r: (r[0] is None, r[0] or 0, repr(r)))


@pytest.fixture(scope="module")
def documents():
    """Texts that share passages, with null, empty, periodic and repeated ones."""
    draw = random.Random(5)
    words = lambda n: [draw.choice(["a", "bb", "c", "dé", "e", "ff"]) for _ in range(n)]
    shared = [words(20) for _ in range(4)]
    rows = []
    for i in range(90):
        text = []
        for _ in range(draw.randint(0, 4)):
            text += draw.choice(shared)[draw.randint(0, 4) : draw.randint(14, 20)] if draw.random() < 0.5 else words(draw.randint(0, 12))
        rows.append((i * 3, draw.choice([" ", "  ", "\n"]).join(text)))
    return [*rows, (1000, None), (1001, ""), (None, rows[5][1]), (1002, rows[7][1]), (1003, "x " * 40)]


def frame(spark, rows):
    """Extra columns carry names that the operators use themselves."""
    return spark.createDataFrame(rows, SCHEMA).withColumn("name", F.lit(1)).withColumn("doc", F.lit(None).cast("long"))


@pytest.mark.parametrize("window", [5, 13])
def test_known_passages(spark, documents, window):
    split = [(d, (t or "").encode().split()) for d, t in documents]
    first = {}
    for doc, words in split:
        for i in range(len(words) - window + 1) if doc is not None else ():
            key = tuple(words[i : i + window])
            first[key] = min(first.get(key, doc), doc)
    expected = []
    for doc, words in split:
        gone = set()
        for i in range(len(words) - window + 1) if doc is not None else ():
            if first[tuple(words[i : i + window])] < doc:
                gone.update(range(i, i + window))
        expected.append((doc, len(words), len(gone), b" ".join(w for i, w in enumerate(words) if i not in gone).decode()))
    found = passage_dedup.remove_known_passages(frame(spark, documents), window=window)
    assert by_id(found.collect()) == by_id(expected)


def test_known_passages_with_ids_near_the_largest(spark, documents):
    offset = 2**63 - 2000
    found, moved = (
        passage_dedup.remove_known_passages(frame(spark, [(d if d is None else d + by, t) for d, t in documents]), window=5).collect()
        for by in (0, offset)
    )
    assert by_id(moved) == by_id([(r[0] if r[0] is None else r[0] + offset, *r[1:]) for r in found])


@pytest.mark.parametrize("length", [10, 40])
def test_repeated_bytes(spark, documents, length):
    texts = [(d, (t or "").encode()) for d, t in documents]
    counts = Counter(t[i : i + length] for d, t in texts if d is not None for i in range(len(t) - length + 1))
    expected = []
    for doc, text in texts:
        gone = set()
        for i in range(len(text) - length + 1) if doc is not None else ():
            if counts[text[i : i + length]] > 1:
                gone.update(range(i, i + length))
        spans = sum(i - 1 not in gone for i in gone)
        expected.append((doc, len(text), len(gone), spans, bytes(b for i, b in enumerate(text) if i not in gone)))
    found = byte_dedup.remove_repeated_bytes(frame(spark, documents), length=length).collect()
    assert by_id([(*r[:4], bytes(r[4])) for r in found]) == by_id(expected)


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        corner, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            corner, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, corner + (x != y))
    return row[-1]


@pytest.mark.parametrize("near", [((1, 1),), line_dedup.NEAR, ((10, 2), (33, 5))])
def test_near_lines(spark, near):
    draw = random.Random(2)
    sizes = (1, 2, 5, 16, 17, 31, 32, 33, 34, 47, 48, 63, 64, 65, 127, 128, 129, 257)
    base = ["".join(draw.choice("abcdé ") for _ in range(n)) for n in sizes]

    def changed(line):
        for _ in range(draw.choice([0, 1, 1, 2, 3, 4, 6])):
            at, kind = draw.randint(0, len(line)), draw.randint(0, 2)
            line = line[:at] + ("" if kind == 0 else draw.choice("abx")) + line[at + (kind != 1) :]
        return line

    rows = [(i, "\n".join(changed(draw.choice(base)) for _ in range(draw.randint(0, 6)))) for i in range(80)]
    rows += [(500, None), (None, "abc\nabc"), (501, ""), (502, "\n\n a\n")]
    lines = sorted(
        (d, p, line.strip(" ").lower())
        for d, t in rows if d is not None and t is not None
        for p, line in enumerate(t.split("\n")) if line.strip(" ")
    )

    def repeats(line, other):
        edits = max((e for least, e in near if min(len(line), len(other)) >= least), default=0)
        return abs(len(line) - len(other)) <= edits and distance(line, other) <= edits

    expected = {(d, p) for i, (d, p, line) in enumerate(lines) if any(repeats(line, other) for *_, other in lines[:i])}
    assert {tuple(r) for r in line_dedup.repeated_lines(spark.createDataFrame(rows, SCHEMA), near=near).collect()} == expected
    kept = dict(map(tuple, line_dedup.remove_repeated_lines(spark.createDataFrame(rows, SCHEMA), near=near).where("doc_id IS NOT NULL").collect()))
    for doc, text in rows:
        if doc is not None:
            stays = text and "\n".join(line for p, line in enumerate(text.split("\n")) if (doc, p) not in expected)
            assert kept[doc] == stays


def test_long_lines_may_differ_in_more_characters(spark):
    line = "a line of more than forty characters, copied with three typing errors"
    rows = [(1, line), (2, line.replace("more", "mroe").replace("copied", "copid")), (3, "forty characters")]
    assert [tuple(r) for r in line_dedup.repeated_lines(spark.createDataFrame(rows, SCHEMA)).collect()] == [(2, 0)]


def test_different_short_lines_stay(spark):
    rows = [(1, "1998\n1999\nbe to.\ndas."), (2, "by to.\nwas.\n1999\nnineteen characters"), (3, "nineteen character")]
    assert [tuple(r) for r in line_dedup.repeated_lines(spark.createDataFrame(rows, SCHEMA)).collect()] == [(2, 2)]


@pytest.mark.parametrize("size", [2, 5])
def test_near_duplicates(spark, size):
    draw = random.Random(4)
    rows = []
    for _ in range(12):
        words = [draw.choice("abcdefghij") * draw.randint(1, 5) for _ in range(draw.choice([1, 3, 60, 120]))]
        for _ in range(draw.randint(1, 7)):
            copy = list(words)
            for _ in range(draw.randint(0, 4)):
                copy[draw.randrange(len(copy))] = draw.choice("xyz")
            rows.append((len(rows), " ".join(copy).upper() if draw.random() < 0.3 else "\t".join(copy)))
    rows += [(900, None), (901, " \n"), (902, "")]
    sets = {}
    for doc, text in rows:
        words = (text or "").lower().split()
        sets[doc] = {tuple(words[i : i + size]) for i in range(len(words) - size + 1)} or ({tuple(words)} if words else set())
    groups = {doc: doc for doc in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    groups[a] = groups[b] = min(groups[a], groups[b])
    found = minhash_dedup.near_duplicates(frame(spark, [*rows, (None, rows[0][1])]), shingle_words=size).collect()
    expected = [(doc, len(sets[doc]), groups[doc]) for doc in sets]
    assert by_id([r for r in found if r[0] is not None]) == by_id(expected)
    assert [r[2] for r in found if r[0] is None] == [None]


def test_rare_shingles_keep_every_link(spark):
    """Copies of one set with similarities on both sides of the limit."""
    draw = random.Random(3)
    sets = {i: {*draw.sample(range(60), 60 - draw.randint(0, 9)), *(1000 * i + k for k in range(draw.randint(1, 9)))} for i in range(1, 70)}
    links = {(a, b) for a in sets for b in sets if a < b and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])}
    nodes = spark.createDataFrame([(i, i) for i in sets], "node long, component long")
    shingles = spark.createDataFrame([(i, list(s)) for i, s in sets.items()], "id long, shingles array<long>")
    pairs = {tuple(r) for r in minhash_dedup._pairs_sharing_rare_shingles(nodes, shingles, 80).collect()}
    assert links and links <= pairs
    assert len(pairs) < len(sets) * (len(sets) - 1) / 4


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (101, 100), (7, 7), (None, 3)], "a long, b long")
    found = {r.id: r.component for r in components.connected_components(links).collect()}
    assert found == {**{i: 0 for i in range(1, 41)}, 101: 100}


@pytest.mark.parametrize(
    "operator",
    [passage_dedup.remove_known_passages, byte_dedup.remove_repeated_bytes, line_dedup.remove_repeated_lines, minhash_dedup.near_duplicates],
)
def test_empty_tables(spark, operator):
    assert operator(spark.createDataFrame([], SCHEMA)).collect() == []
