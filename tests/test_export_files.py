"""Raw export files on storage read back as numbered lines."""

from __future__ import annotations

import os
from urllib.parse import urlparse

import pytest

from coinframe.plans import jobs
from coinframe.sources.export_files import read_export_lines, read_stored_lines, store_files
from coinframe.sources.export_lines import scan_export_lines
from coinframe.sources.tables import MARKET_CSV_LINES, MARKET_EXPORT_FILES, read_table
from tests.conftest import assert_rows_equal
from tests.plain_csv import read_lines


def write_files(folder: str, files: dict[str, list[str]], ending: str) -> None:
    os.makedirs(folder, exist_ok=True)
    for name, lines in files.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as handle:
            handle.write(ending.join(lines) + ending)


def test_lines_keep_numbers_across_splits(spark, sf_small, scratch):
    table = read_table(spark, sf_small, MARKET_CSV_LINES)
    rows = sorted(table.collect(), key=lambda r: (r.file_name, r.line_no))
    files: dict[str, list[str]] = {}
    for r in rows:
        files.setdefault(r.file_name, []).append(r.line.rstrip("\r"))
    # Made-up file names with a space and a plus sign, and a copy of one file.
    first = next(iter(files))
    files["renamed export + copy (2).csv"] = files[first]
    folder = urlparse(scratch).path
    write_files(os.path.join(folder, "lf"), files, "\n")
    write_files(os.path.join(folder, "crlf"), files, "\r\n")
    expected = [
        (name, i, line.lstrip("﻿") if i == 1 else line)
        for name, lines in files.items()
        for i, line in enumerate(lines, 1)
    ]
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        for ending in ("lf", "crlf"):
            got = read_export_lines(spark, f"{scratch}/{ending}")
            assert got.rdd.getNumPartitions() > len(files)
            assert_rows_equal([tuple(r) for r in got.collect()], expected)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)


def test_scan_of_files_equals_scan_of_table(spark, sf_small, scratch):
    table = read_table(spark, sf_small, MARKET_CSV_LINES)
    files: dict[str, list[str]] = {}
    for r in sorted(table.collect(), key=lambda r: (r.file_name, r.line_no)):
        files.setdefault(r.file_name, []).append(r.line.rstrip("\r"))
    write_files(urlparse(scratch).path, files, "\r\n")
    from_files = scan_export_lines(read_export_lines(spark, scratch))
    from_table = scan_export_lines(table)
    assert_rows_equal([tuple(r) for r in from_files.collect()], [tuple(r) for r in from_table.collect()])


def test_staged_lines_table_equals_direct_reading(spark, sf_small, scratch):
    from coinframe.sources.export_files import stage_export_lines

    table = read_table(spark, sf_small, MARKET_CSV_LINES)
    files: dict[str, list[str]] = {}
    for r in sorted(table.collect(), key=lambda r: (r.file_name, r.line_no)):
        files.setdefault(r.file_name, []).append(r.line.rstrip("\r"))
    write_files(urlparse(scratch).path + "/files", files, "\n")
    staged = stage_export_lines(spark, f"{scratch}/files", f"{scratch}/lines")
    direct = read_export_lines(spark, f"{scratch}/files")
    assert_rows_equal([tuple(r) for r in staged.collect()], [tuple(r) for r in direct.collect()])


def lines_of(files):
    """Numbered lines of ``(name, content)`` pairs, cut at line feeds alone."""
    for name, content in files:
        lines = content.split("\n")
        yield from ((name, i, line) for i, line in enumerate(lines[:-1] if lines[-1] == "" else lines, 1))


def test_stored_files_keep_names_and_bytes(spark, scratch):
    # Made-up names that a path or Spark would misread, and texts with odd endings.
    files = [
        ("plain.csv", "a,b\n1,2\n"), ("no end.csv", "a,b\r\n1,2"), ("in/a folder + %20.csv", "a\rb\r\r\n\n\n x"),
        (".hidden", "\ufeffa\n"), ("_also hidden", "é\x00\n"), ("empty.csv", ""), ("brackets [1] {2} *?.csv", "\n"), ("ж=1", "b"),
    ]
    given = spark.createDataFrame([*files, (None, "lost"), ("null.csv", None)], "file_name string, content string")
    assert store_files(given.repartition(3), scratch) == len(files) + 1
    folder = urlparse(scratch).path
    stored = [open(os.path.join(folder, name), "rb").read().decode() for name in os.listdir(folder) if not name.startswith(".")]
    assert sorted(stored) == sorted([*(content for _, content in files), ""])
    got = {tuple(r) for r in read_stored_lines(spark, scratch).collect()}
    # The reader drops the mark at the start of a file.
    assert got == {(name, i, line.lstrip("\ufeff")) for name, i, line in lines_of(files)}


@pytest.mark.parametrize("split_bytes", ["20000", "128m"])
def test_files_scan_equals_plain_reading(spark, odd_dir, split_bytes):
    """However files are divided for reading, rows are those of a plain reading."""
    files = [tuple(r) for r in read_table(spark, odd_dir, MARKET_EXPORT_FILES).select("file_name", "content").distinct().collect()]
    expected, _ = read_lines(lines_of(files))
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    try:
        got = [tuple(r) for r in jobs.csv_files_scan(spark, odd_dir).collect()]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert max(len(content) for _, content in files) > 3 * 20000
    assert_rows_equal(got, expected)
