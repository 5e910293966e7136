"""The n-gram join against all pairs, on made-up texts."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from coinframe.llm import ngram_join


def all_groups(rows, size, percent):
    sets = {}
    for doc, text in rows:
        words = (text or "").lower().split()
        sets[doc] = {tuple(words[i : i + size]) for i in range(len(words) - size + 1)} or ({tuple(words)} if words else set())
    groups = {doc: doc for doc in sets}
    links = [
        (a, b) for a in sets for b in sets
        if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    ]
    for _ in sets:
        for a, b in links:
            groups[a] = groups[b] = min(groups[a], groups[b])
    return {(doc, len(sets[doc]), groups[doc]) for doc in sets}, links


@pytest.mark.parametrize("size, percent", [(4, 85), (2, 60), (1, 100)])
def test_groups_of_near_copies(spark, size, percent):
    draw = random.Random(size)
    rows, common = [], "this passage stands in many otherwise different texts".split()
    for _ in range(14):
        words = [draw.choice("abcdefghij") * draw.randint(1, 5) for _ in range(draw.choice([1, 3, 60, 150]))]
        for _ in range(draw.randint(1, 9)):
            copy = list(words)
            for _ in range(draw.randint(0, 4)):
                copy[draw.randrange(len(copy))] = draw.choice("xyz")
            if draw.random() < 0.3:
                copy += common
            rows.append((len(rows), " ".join(copy).upper() if draw.random() < 0.3 else "\t".join(copy)))
    rows += [(900, None), (901, " \n"), (902, "")]
    expected, links = all_groups(rows, size, percent)
    assert links
    documents = spark.createDataFrame([*rows, (None, rows[0][1])], "doc_id long, text string").withColumn("node", F.lit("x"))
    found = ngram_join.similar_groups(documents, shingle_words=size, percent=percent).collect()
    assert {tuple(r) for r in found if r[0] is not None} == expected
    assert len(found) == len(rows) + 1
    assert [r[2] for r in found if r[0] is None] == [None]


def test_no_rows(spark):
    assert ngram_join.similar_groups(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_sketches_tell_half_copies_apart_and_keep_links(spark):
    draw = np.random.default_rng(5)
    pairs = []
    for size in (1, 40, 64, 65, 500, 520, 3000):
        for kept, grown in ((1.0, 0), (0.95, 0), (0.93, 0.05), (1.0, 0.17), (0.6, 0.4), (0.0, 1.0)):
            ours = draw.integers(0, 1 << 63, size, dtype=np.uint64)
            theirs = np.concatenate((ours[: max(1, round(kept * size))], draw.integers(0, 1 << 63, round(grown * size), dtype=np.uint64)))
            shared = len(np.intersect1d(ours, theirs))
            pairs.append((ours, theirs, shared / (len(ours) + len(theirs) - shared)))
    sides = []
    for side in (0, 1):
        sizes = np.array([len(pair[side]) for pair in pairs])
        sides += [pa.array(sizes), ngram_join._sketches(np.concatenate([pair[side] for pair in pairs]), sizes)]
    table = pa.table([pa.array([pair[2] for pair in pairs]), *sides], names=["similarity", "a_n_shingles", "a_sketch", "b_n_shingles", "b_sketch"])
    found = spark.createDataFrame(table).select("similarity", "a_n_shingles", ngram_join._may_be_linked(85).alias("open")).collect()
    assert len({len(words) for words in sides[1].to_pylist()}) > 3
    assert all(row.open for row in found if row.similarity >= 0.85)
    assert not any(row.open for row in found if row.similarity < 0.6 and row.a_n_shingles >= 40)
