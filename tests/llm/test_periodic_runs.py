"""Periodic runs against their definition, on made-up texts."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from coinframe.llm import periodic_runs


def runs_by_definition(words, min_words):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end - start >= period and end + period - start >= min_words:
                found.setdefault((start, end + period - start), period)
            start = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def made_up_words(draw):
    words = []
    for _ in range(draw.randint(0, 6)):
        part = [draw.choice(draw.choice(["ab", "abcdefgh"])) for _ in range(draw.randint(1, 9))]
        words += part * draw.choice([1, 1, 2, 3, 7]) + part[: draw.randint(0, len(part))]
    return words


@pytest.mark.parametrize("min_words", [2, 5, 12])
def test_runs_of_many_rows(min_words):
    draw = random.Random(min_words)
    texts = [made_up_words(draw) for _ in range(400)] + [["a"] * 300, ["a"] * 5 + ["b"], []]
    words = np.array([ord(w) for text in texts for w in text], np.uint64)
    rows = np.repeat(np.arange(len(texts)), [len(text) for text in texts])
    firsts = np.cumsum([0, *map(len, texts)])
    expected = [(firsts[i] + s, n, p) for i, text in enumerate(texts) for s, n, p in runs_by_definition(text, min_words)]
    assert [tuple(run) for run in periodic_runs.find_runs(words, rows, min_words).tolist()] == expected
    assert expected


def test_collapsed_texts(spark):
    draw = random.Random(7)
    rows = [(i, draw.choice([" ", "\n", " \t"]).join(made_up_words(draw))) for i in range(60)]
    rows += [(100, None), (101, ""), (102, " \n "), (None, "x y " * 9), (3, "x y " * 9), (103, "é " * 12 + "e")]
    documents = spark.createDataFrame(rows, "doc_id long, text string").withColumn("id", F.lit("other")).withColumn("runs", F.lit(1))
    expected = []
    for doc, text in rows:
        words = (text or "").split()
        runs = runs_by_definition(words, 12)
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        expected.append((doc, len(words), runs, " ".join(w for i, w in enumerate(words) if i not in gone)))
    found = [(r.doc_id, r.n_words, [tuple(run) for run in r.runs], r.collapsed) for r in periodic_runs.collapse_runs(documents).collect()]
    assert sorted(found, key=repr) == sorted(expected, key=repr)


def test_no_rows(spark):
    assert periodic_runs.collapse_runs(spark.createDataFrame([], "doc_id long, text string")).collect() == []
