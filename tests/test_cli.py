"""Command-line jobs, run in-process on the test session."""

from __future__ import annotations

from coinframe.__main__ import main
from coinframe.plans import generate, report
from coinframe.sources.export_files import read_export_lines
from coinframe.sources.export_lines import scan_export_lines
from tests.conftest import assert_rows_equal


def test_generate_then_report_from_csv(spark, scratch, capsys):
    assert main(["generate", "--rows", "3000", "--seed", "7", "--output", f"{scratch}/gen"], spark) == 0
    scanned = scan_export_lines(read_export_lines(spark, f"{scratch}/gen")).drop("file_name", "line_no")
    expected = generate.generate_market(spark, 3000, 7)
    assert_rows_equal([tuple(r) for r in scanned.collect()], [tuple(r) for r in expected.collect()], rel=0.0)

    assert main(["report", "--csv", f"{scratch}/gen", "--output", f"{scratch}/report"], spark) == 0
    out = capsys.readouterr().out
    assert "avg_price_by_crypto" in out and "row_count" in out
    written = spark.read.parquet(f"{scratch}/report/report")
    assert_rows_equal(
        [tuple(r) for r in written.collect()], [tuple(r) for r in report.market_report(expected).collect()]
    )


def test_validate_and_cached_report_from_tables(spark, sf_small, scratch, capsys):
    assert main(["validate", "--tables", sf_small, "--output", f"{scratch}/checked"], spark) == 0
    assert main(["report", "--tables", sf_small, "--profile", "cached", "--partitions", "4", "--output", f"{scratch}/r"], spark) == 0
    out = capsys.readouterr().out
    assert "partitions: 4" in out and "field_count" in out


def test_stream_once_over_landed_lines(spark, sf_small, scratch, capsys):
    lines = spark.read.parquet(f"{sf_small}/market_csv_lines.parquet")
    lines.repartition("file_name").write.parquet(f"{scratch}/landing")
    args = ["stream", "--landing", f"{scratch}/landing", "--state", f"{scratch}/state", "--once", "--max-files", "2"]
    assert main(args, spark) == 0
    out = capsys.readouterr().out
    assert "row_count" in out and "avg_price_by_crypto" in out
