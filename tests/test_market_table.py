"""The growing market table, its load audit and exact sums."""

from __future__ import annotations

import math
import random
from fractions import Fraction

import pytest

from coinframe.functions.exact_sums import exact_sum
from coinframe.plans import jobs
from coinframe.sources.export_lines import load_market_table
from coinframe.sources.market_table import MarketTable, audit_load
from tests.conftest import assert_rows_equal

LINES = "file_name string, line_no long, line string"
HEADER = "record_id,crypto_type,volume_usd"
COLUMNS = ["file_name", "line_no", "record_id", "crypto_type", "volume_usd"]


def export(spark, files):
    """Made-up export files: name to data lines."""
    rows = [(name, n, line) for name, lines in files.items() for n, line in enumerate([HEADER, *lines], 1)]
    return spark.createDataFrame(rows, LINES)


@pytest.mark.parametrize("partitions", [1, 7])
def test_exact_sum_is_the_nearest_double(spark, partitions):
    draw = random.Random(5)
    values = [math.ldexp(draw.uniform(-1, 1), draw.randint(-1074, 1000)) for _ in range(500)]
    groups = {
        "wide": values,
        "near": [draw.uniform(0, 1e9) for _ in range(500)],
        "cancels": [1e300, 1.0, -1e300, 2.0**-1074, None],
        "tie": [1.0, 2.0**-53],
        "powers": [2.0**n for n in range(-1074, 1023)],
        "nothing": [None],
        "zero": [-0.0, 0.0],
    }
    rows = [(key, value) for key, found in groups.items() for value in found]
    df = spark.createDataFrame(rows, "k string, v double").repartition(partitions)
    got = {row.k: (row.row_count, row.total) for row in exact_sum(df, ["k"], "v", "total").collect()}
    want = {k: (len(found), float(sum(Fraction(v) for v in found if v is not None))) for k, found in groups.items()}
    assert got == want


def test_exact_sum_of_special_values(spark):
    inf, huge = math.inf, 1.7e308
    rows = [("a", inf), ("a", 1.0), ("b", inf), ("b", -inf), ("c", math.nan), ("c", 2.0), ("d", -huge), ("d", -huge)]
    got = dict(exact_sum(spark.createDataFrame(rows, "k string, v double"), ["k"], "v", "t").select("k", "t").collect())
    assert got["a"] == inf and math.isnan(got["b"]) and math.isnan(got["c"]) and got["d"] == -inf


def test_merges_equal_one_load(spark, scratch):
    first = export(spark, {"b": ["1,Old,1", "2,Stays,2", "990001,Far,3", "5,Bad,x"]})
    second = export(spark, {"a": ["1,New,4", "3,Added,5", ",Lost,1"], "c": ["2,Late,6"]})
    table = MarketTable(spark, scratch + "/table", parts=16)
    table.merge({0: first})
    before = table.current_parts()
    changed = table.merge({0: second})
    after = table.current_parts()
    assert changed and {p: f for p, f in after.items() if p not in changed}.items() <= before.items()
    assert len(before) == 2 and len(changed) == 1
    whole = load_market_table(first.unionByName(second), scratch + "/whole")
    assert_rows_equal(table.records().select(COLUMNS).collect(), whole.valid.select(COLUMNS).collect())
    assert table.merge({0: second}) == [] and table.current_parts() == after
    bad = table.quarantined().drop("origin")
    assert_rows_equal(bad.collect(), whole.quarantined.select(bad.columns).collect())


def test_files_of_one_name_but_other_origin_are_other_files(spark, scratch):
    table = MarketTable(spark, scratch, parts=4)
    again = spark.createDataFrame([("a", 1, "crypto_type,record_id"), ("a", 2, "Second,1"), ("a", 3, "More,2")], LINES)
    table.merge({1: again})
    table.merge({0: export(spark, {"a": ["1,First,1"]})})
    found = table.records().select("line_no", "record_id", "crypto_type").collect()
    assert_rows_equal(found, [(2, 1, "First"), (3, 2, "More")])


def test_table_without_rows(spark, scratch):
    table = MarketTable(spark, scratch)
    assert table.merge({0: export(spark, {}), 1: export(spark, {"a": []})}) == []
    assert table.records().count() == 0 and table.quarantined().count() == 0


def test_merge_job_equals_one_load_of_all_lines(spark, sf_small, scratch):
    lines = spark.read.parquet(f"{sf_small}/market_csv_lines.parquet")
    files = jobs._file_lines(spark, sf_small, scratch + "/files")
    merged = jobs.market_table_merge(spark, sf_small)
    whole = load_market_table(lines.unionByName(files), scratch).valid
    assert merged.columns == whole.columns
    assert_rows_equal(merged.collect(), whole.collect())


def test_audit_accounts_for_every_line(spark, scratch):
    files = {"a": ["1,X,0.1", "2,X,0.2", "3,X,0.3", "4,X,", "", "5,X,bad", ",X,1"], "b": ["1,X,9", "6,X,7"], "c": []}
    lines = export(spark, files)
    got = audit_load(lines.unionByName(lines), scratch).collect()
    total = float(sum(map(Fraction, (0.1, 0.2, 0.3))))
    assert sorted(map(tuple, got)) == [("a", 6, 2, 0, 4, total), ("b", 2, 0, 1, 1, 7.0), ("c", 0, 0, 0, 0, 0.0)]


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_audit_agrees_with_the_load(spark, request, folder):
    base = request.getfixturevalue(folder)
    volumes = {}
    for row in jobs.market_table_load(spark, base).select("file_name", "volume_usd").collect():
        volumes.setdefault(row.file_name, []).append(row.volume_usd)
    got = jobs.market_load_audit(spark, base).collect()
    assert {r.file_name: (r.loaded_lines, r.loaded_volume_usd) for r in got if r.loaded_lines} == {
        name: (len(found), math.fsum(v for v in found if v is not None)) for name, found in volumes.items()
    }
    assert all(r.data_lines == r.quarantined_lines + r.repeated_lines + r.loaded_lines for r in got)
