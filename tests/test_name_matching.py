"""Suggestions for unknown exchange names."""

from __future__ import annotations

from collections import defaultdict

import pytest

from coinframe.operators.name_matching import fold_name, similar_names, suggest_exchanges
from coinframe.plans import jobs
from tests.conftest import assert_rows_equal


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def suggestions_by_hand(records, profiles, limit=2):
    ids = defaultdict(set)
    for record_id, name in records:
        if name is not None and name not in profiles:
            ids[name].add(record_id)
    for name, found in ids.items():
        near = [(edits(fold_name(name), fold_name(p)), p) for p in profiles if abs(len(fold_name(name)) - len(fold_name(p))) <= limit]
        distance, best = min(near, default=(limit + 1, None))
        yield (name, len(found), best, distance) if distance <= limit else (name, len(found), None, None)


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_equals_comparing_all_names(spark, request, folder):
    base = request.getfixturevalue(folder)
    records = spark.read.parquet(f"{base}/market_records.parquet").select("record_id", "exchange").collect()
    profiles = {r.exchange for r in spark.read.parquet(f"{base}/exchange_profiles.parquet").collect()}
    got = jobs.exchange_name_suggestions(spark, base).collect()
    assert_rows_equal(got, list(suggestions_by_hand(records, profiles)))


def test_short_names_and_shifted_letters(spark):
    known = ["", "a", "ab", "abc", "abcdef", "abcdefghi", "Lumière", "zzzzzzzz"]
    names = ["b", "ba", "xabcdef", "cdefghi", "abcdefghixy", "abxdeyf", "​LUMIÈRE\t", " \n", "zzzzzz", "qqqq", "x" * 3000]
    frames = [spark.createDataFrame([(n,) for n in rows], "exchange string") for rows in (names, known)]
    got = similar_names(*frames, 2).collect()
    folded = [(n, k, edits(fold_name(n), fold_name(k))) for n in names for k in known]
    assert sorted(map(tuple, got)) == sorted(row for row in folded if row[2] <= 2)


def test_without_records_or_profiles(spark):
    records = spark.createDataFrame([(1, "A"), (1, "A"), (2, None)], "record_id long, exchange string")
    none = spark.createDataFrame([], "exchange string")
    assert suggest_exchanges(records, none).collect() == [("A", 1, None, None)]
    assert suggest_exchanges(records.limit(0), none).collect() == []
