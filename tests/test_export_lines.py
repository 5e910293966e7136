"""Reading, checking and typing export files stored line by line."""

from __future__ import annotations

import re
from datetime import datetime

import pytest

from coinframe.sources import export_lines as X
from coinframe.sources.export_lines import LINE_KEYS
from coinframe.sources.tables import MARKET_CSV_LINES, read_table
from coinframe.streaming.report_stream import LINES_SCHEMA
from tests.conftest import assert_rows_equal, duck, final_plan, plan_text
from tests.plain_csv import read_lines

DOC_HEADER = (
    "record_id,timestamp,crypto_type,exchange,region,price_usd,volume_usd,hash_rate_ths,"
    "blockchain_fees_usd,is_anomaly,energy_consumption_kw,founded_year,hq,regulated"
)
ALPHA_HEADER = ",".join(sorted(DOC_HEADER.split(",")))


def doc_line(rid, ts="2025-01-01 00:01:00", coin="Orvane", price="10.5", anomaly="False", hq="Lowen", extra=""):
    return f"{rid},{ts},{coin},Veldex,Asia,{price},100.25,120.5,3.5,{anomaly},900.0,2012,{hq},True{extra}"


def alpha_line(rid, coin="Halvard", price="2.5"):
    # blockchain_fees_usd,crypto_type,energy_consumption_kw,exchange,founded_year,hash_rate_ths,hq,
    # is_anomaly,price_usd,record_id,region,regulated,timestamp,volume_usd
    return f'4.25,{coin},50.0,Norbit,2019,99.9,"Amberlund, Lowen",true,{price},{rid},Europe,false,2025-03-02T10:11:12,7.5'


# Export lines made up for the test: a byte-order mark, carriage returns,
# both header orders, quoting, bad cells, blank, short and junk lines, a
# repeated line and a re-sent copy of a file under another name.
LINES = [
    ("a.csv", 1, "﻿" + DOC_HEADER + "\r"),
    ("a.csv", 2, doc_line(1) + "\r"),
    ("a.csv", 3, doc_line(2, ts="2025-02-30 10:00:00") + "\r"),
    ("a.csv", 4, doc_line(3, price='"1,204.55"') + "\r"),
    ("a.csv", 5, doc_line(4, coin='" Lumière\t"', hq='"Say ""hi"", then"') + "\r"),
    ("a.csv", 6, "\r"),
    ("a.csv", 7, doc_line(5)[:40] + "\r"),
    ("a.csv", 8, doc_line(6, price="n/a", anomaly="TRUE") + "\r"),
    ("a.csv", 9, "#### export interrupted, resuming ####\r"),
    ("a.csv", 10, doc_line(7, hq='"open quote, never closed') + "\r"),
    ("a.csv", 11, doc_line(8, price="", coin="") + "\r"),
    ("a.csv", 11, doc_line(8, price="", coin="") + "\r"),
    ("a.csv", 12, doc_line(9, price="-1.5e3", anomaly="fAlSe") + "\r"),
    ("b.csv", 1, ALPHA_HEADER),
    ("b.csv", 2, alpha_line(20)),
    ("b.csv", 3, alpha_line(21, price="NaN")),
    ("b.csv", 4, ""),
    ("b (1).csv", 1, ALPHA_HEADER),
    ("b (1).csv", 2, alpha_line(20)),
    ("b (1).csv", 3, alpha_line(21, price="NaN")),
]


@pytest.fixture()
def lines(spark):
    return spark.createDataFrame(LINES, LINES_SCHEMA)


def test_scan_binds_by_name_and_types_cells(spark, lines):
    got = {(r.file_name, r.line_no): r for r in X.scan_export_lines(lines).collect()}
    assert sorted(got) == sorted(
        [("a.csv", n) for n in (2, 3, 4, 5, 8, 11, 12)] + [(f, n) for f in ("b.csv", "b (1).csv") for n in (2, 3)]
    )
    first = got[("a.csv", 2)]
    assert first.record_id == 1 and first.timestamp == datetime(2025, 1, 1, 0, 1)
    assert first.regulated is True and first.hq == "Lowen" and first.founded_year == 2012
    assert got[("a.csv", 3)].timestamp is None
    assert got[("a.csv", 4)].price_usd is None
    assert got[("a.csv", 5)].crypto_type == " Lumière\t"
    assert got[("a.csv", 5)].hq == 'Say "hi", then'
    assert got[("a.csv", 8)].price_usd is None and got[("a.csv", 8)].is_anomaly is True
    assert got[("a.csv", 11)].crypto_type is None and got[("a.csv", 11)].price_usd is None
    assert got[("a.csv", 12)].price_usd == -1500.0 and got[("a.csv", 12)].is_anomaly is False
    alpha = got[("b.csv", 2)]
    assert (alpha.record_id, alpha.crypto_type, alpha.price_usd, alpha.hq) == (20, "Halvard", 2.5, "Amberlund, Lowen")
    assert alpha.timestamp == datetime(2025, 3, 2, 10, 11, 12) and alpha.blockchain_fees_usd == 4.25
    assert got[("b.csv", 3)].price_usd is None
    assert got[("b (1).csv", 2)].record_id == 20


def test_scan_matches_python_reading(spark, lines):
    expected, _ = read_lines(LINES)
    assert_rows_equal([tuple(r) for r in X.scan_export_lines(lines).collect()], expected)


def test_validate_reasons_and_partition(spark, lines, scratch):
    out = X.validate_export_lines(lines, scratch)
    bad = {(r.file_name, r.line_no): (r.reason, r.bad_column) for r in out.quarantined.collect()}
    assert bad == {
        ("a.csv", 3): ("bad_value", "timestamp"),
        ("a.csv", 4): ("bad_value", "price_usd"),
        ("a.csv", 7): ("field_count", None),
        ("a.csv", 8): ("bad_value", "price_usd"),
        ("a.csv", 9): ("field_count", None),
        ("a.csv", 10): ("field_count", None),
        ("b.csv", 3): ("bad_value", "price_usd"),
        ("b (1).csv", 3): ("bad_value", "price_usd"),
    }
    valid = {(r.file_name, r.line_no) for r in out.valid.collect()}
    assert valid.isdisjoint(bad)
    assert valid | set(bad) == {(f, n) for f, n, t in LINES if n > 1 and t.strip("\r﻿") != ""}
    stored = next(r.line for r in out.quarantined.collect() if r.line_no == 9)
    assert stored == "#### export interrupted, resuming ####\r"


def test_infer_schema(spark, lines):
    got = {r.column_name: (r.position, r.data_type) for r in X.infer_export_schema(lines).collect()}
    assert len(got) == 14
    assert got["record_id"] == (1, "int")
    assert got["timestamp"] == (2, "string")
    assert got["price_usd"] == (6, "string")
    assert got["hash_rate_ths"] == (8, "double")
    assert got["is_anomaly"] == (10, "boolean")
    assert got["founded_year"] == (12, "int")
    assert got["regulated"] == (14, "boolean")


def test_infer_schema_type_ladder(spark):
    header = "a,b,c,d,e,f,g,h"
    rows = [
        ("x.csv", 1, header),
        ("x.csv", 2, "1,5000000000,1.5,2025-01-01 00:00:00,TRUE,,NaN,text"),
        ("x.csv", 3, "-2,7,3,2025-12-31T23:59:59,false,,-Infinity,1"),
    ]
    got = {r.column_name: r.data_type for r in X.infer_export_schema(spark.createDataFrame(rows, LINES_SCHEMA)).collect()}
    assert got == {
        "a": "int",
        "b": "bigint",
        "c": "double",
        "d": "timestamp",
        "e": "boolean",
        "f": "string",
        "g": "double",
        "h": "string",
    }


def test_scan_inferred_types(spark, lines):
    df = X.scan_export_lines_inferred(lines)
    types = dict(df.dtypes)
    assert types["record_id"] == "int" and types["price_usd"] == "string" and types["hash_rate_ths"] == "double"
    assert df.count() == 11


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_scan_and_validate_match_python_on_tables(spark, request, folder, scratch):
    base = request.getfixturevalue(folder)
    table = read_table(spark, base, MARKET_CSV_LINES)
    raw = [tuple(r) for r in table.collect()]
    expected_rows, expected_bad = read_lines(raw)
    assert_rows_equal([tuple(r) for r in X.scan_export_lines(table).collect()], expected_rows)
    quarantined = X.validate_export_lines(table, scratch).quarantined
    assert_rows_equal([tuple(r) for r in quarantined.collect()], expected_bad)


def test_scan_plan_broadcasts_few_headers_and_stays_in_jvm(spark, sf_small):
    table = read_table(spark, sf_small, MARKET_CSV_LINES)
    plan = plan_text(X.scan_export_lines(table))
    assert "BroadcastHashJoin" in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_scan_without_broadcast_uses_shuffle_join(spark, lines):
    df = X.scan_export_lines(lines, max_broadcast_files=1)
    assert "SortMergeJoin" in plan_text(df)
    expected, _ = read_lines(LINES)
    assert_rows_equal([tuple(r) for r in df.collect()], expected)


def test_line_keys_are_unique(spark, odd_dir):
    df = X.scan_export_lines(read_table(spark, odd_dir, MARKET_CSV_LINES))
    assert df.count() == df.select(*LINE_KEYS).distinct().count()


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_export_jobs_match_duckdb(spark, request, folder, scratch):
    base = request.getfixturevalue(folder)
    table = read_table(spark, base, MARKET_CSV_LINES)
    con = duck(base)
    assert_rows_equal(
        [tuple(r) for r in X.scan_export_lines(table).collect()], con.execute(X.EXPORT_LINES_SCAN_SQL).fetchall()
    )
    assert_rows_equal(
        [tuple(r) for r in X.validate_export_lines(table, scratch).quarantined.collect()],
        con.execute(X.EXPORT_LINES_QUARANTINE_SQL).fetchall(),
    )
    assert_rows_equal(
        [tuple(r) for r in X.infer_export_schema(table).collect()],
        con.execute(X.EXPORT_LINES_SCHEMA_SQL).fetchall(),
        ordered=True,
    )


def test_many_files_plan_shuffles_lines_once_and_splits_hot_files(spark, odd_dir):
    table = read_table(spark, odd_dir, MARKET_CSV_LINES)
    expected = [tuple(r) for r in X.scan_export_lines(table).collect()]
    # Treat every file as too many to broadcast and every file over 300 lines as hot.
    checked = X.checked_lines(table, dedupe=True, max_broadcast_files=1, hot_file_lines=300)
    salted = X.typed_rows(checked)
    assert_rows_equal([tuple(r) for r in salted.collect()], expected)
    plan = final_plan(salted)
    assert plan.count("REPARTITION_BY_COL") == 1
    assert re.search(r"Join \[file_name#\d+, salt#\d+\]", plan)
    lines_exchanges = [l for l in plan.splitlines() if "Exchange hashpartitioning(file_name" in l and "line_no" in l]
    assert lines_exchanges == []


def test_lines_without_a_readable_header_are_quarantined(spark, scratch):
    # Made-up files: one without line 1, one whose header leaves a quote open, one sound file.
    rows = [
        ("none.csv", 2, doc_line(1)), ("none.csv", 3, ""), ("torn.csv", 1, '"' + DOC_HEADER), ("torn.csv", 2, doc_line(2)),
        ("good.csv", 1, DOC_HEADER), ("good.csv", 2, doc_line(3, coin='""')),
    ]
    for limit in (100, 0):
        checked = X.validate_export_lines(spark.createDataFrame(rows, LINES_SCHEMA), f"{scratch}/{limit}", max_broadcast_files=limit)
        bad = {(r.file_name, r.line_no, r.reason, r.bad_column) for r in checked.quarantined.collect()}
        assert bad == {("none.csv", 2, "field_count", None), ("torn.csv", 2, "field_count", None)}
        (good,) = checked.valid.collect()
        assert (good.record_id, good.crypto_type) == (3, None)
