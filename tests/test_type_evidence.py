"""Stored type evidence of export files."""

from __future__ import annotations

import pytest

from coinframe.plans import jobs
from coinframe.sources.export_lines import infer_export_schema
from coinframe.sources.type_evidence import add_evidence, schema_from_evidence, type_evidence
from tests.conftest import assert_rows_equal
from tests.plain_csv import parse, split, strip_marks

LINES = "file_name string, line_no long, line string"


def evidence_by_hand(rows):
    """The evidence of export lines, cell by cell."""
    lines = {(name, no): strip_marks(line) for name, no, line in rows}
    found = {}
    for (name, no), header in lines.items():
        if no == 1 and split(header) is not None:
            for position, column in enumerate(split(header), 1):
                found[name, column] = (position, [])
    for (name, no), text in lines.items():
        header, cells = split(lines.get((name, 1), '"')), split(text)
        if no > 1 and text and header is not None and cells is not None and len(cells) == len(header):
            for column, cell in zip(header, cells):
                if cell:
                    found[name, column][1].append(cell)
    kinds = ("int", "bigint", "double", "timestamp", "boolean")
    for (name, column), (position, cells) in found.items():
        fits = (k for k in kinds if all(parse(c, k, special_words=True) is not None for c in cells))
        yield name, column, position, len(cells), next(fits, "string") if cells else None


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_equals_a_reading_by_hand(spark, request, folder):
    base = request.getfixturevalue(folder)
    rows = spark.read.parquet(f"{base}/market_csv_lines.parquet").select("file_name", "line_no", "line").collect()
    assert_rows_equal(jobs.csv_type_evidence(spark, base).collect(), list(evidence_by_hand(rows)))


def test_types_of_all_files_follow_from_the_store(spark, scratch):
    # Made-up files whose columns agree in some and differ in others.
    first = [("a", 1, "i,d,s,none"), ("a", 2, "1,2,2025-01-01 00:00:00,"), ("a", 3, "5000000000,3,x,")]
    second = [("b", 1, "none,new,i,d,s"), ("b", 2, ",true,7,1.5,2025-01-01 00:00:00"), ("c", 1, "i"), ("d", 2, "9")]
    one, two = spark.createDataFrame(first, LINES), spark.createDataFrame(second, LINES)
    before = add_evidence(one, scratch).collect()
    both = one.unionByName(two)
    after = add_evidence(both, scratch)
    assert set(before) < set(after.collect())
    assert_rows_equal(after.collect(), type_evidence(both).collect())
    assert schema_from_evidence(after).collect() == infer_export_schema(both).collect()
    assert add_evidence(both, scratch).count() == after.count()


def test_stored_schema_equals_a_full_scan(spark, sf_small, scratch):
    lines = spark.read.parquet(f"{sf_small}/market_csv_lines.parquet")
    assert schema_from_evidence(add_evidence(lines, scratch)).collect() == infer_export_schema(lines).collect()
