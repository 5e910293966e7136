"""The stacked market report, its jobs and the profile comparison."""

from __future__ import annotations

import glob
import math
import os
from urllib.parse import urlparse

import pytest

from coinframe.plans import jobs, report
from coinframe.sources.tables import read_table
from tests.conftest import assert_rows_equal, duck, final_plan
from tests.records import edge_records, empty_records


def stacked(df):
    return {(r.analysis, r.group_key, r.metric): r.value for r in df.collect()}


def test_baseline_report_on_edge_rows(spark):
    got = stacked(report.market_report(edge_records(spark), report.BASELINE))
    assert got == {
        ("row_count", None, "row_count"): 6.0,
        ("avg_price_by_crypto", "Bitcoin", "avg_price_usd"): 15.25,
        ("avg_price_by_crypto", None, "avg_price_usd"): 5.0,
        ("avg_price_by_crypto", "Solana", "avg_price_usd"): 0.13,
        ("anomaly_counts", None, "anomalies"): 3.0,
        ("anomaly_counts", None, "normal"): 2.0,
        ("region_counts", "Asia", "record_count"): 2.0,
        ("region_counts", "Europe", "record_count"): 2.0,
        ("region_counts", "Africa", "record_count"): 1.0,
        ("region_counts", None, "record_count"): 1.0,
        ("energy_fees", None, "avg_energy_kw"): 300.0,
        ("energy_fees", None, "avg_fees_usd"): 3.0,
        ("energy_fees", None, "total_fees_usd"): 15.0,
        ("volume_stats", None, "avg_volume"): 200.0,
        ("volume_stats", None, "min_volume"): 50.0,
        ("volume_stats", None, "max_volume"): 400.0,
    }


def test_cached_report_on_edge_rows(spark):
    got = stacked(report.market_report(edge_records(spark), report.CACHED))
    assert got[("avg_price_by_crypto", "Solana", "avg_price_usd")] == 0.125
    assert got[("avg_price_by_crypto", "Cardano", "avg_price_usd")] is None
    assert got[("region_counts", "Asia", "count")] == 2.0
    assert ("region_counts", "Asia", "record_count") not in got


def test_report_on_empty_input(spark):
    got = stacked(report.market_report(empty_records(spark)))
    assert got == {
        ("row_count", None, "row_count"): 0.0,
        ("anomaly_counts", None, "anomalies"): 0.0,
        ("anomaly_counts", None, "normal"): 0.0,
        ("energy_fees", None, "avg_energy_kw"): None,
        ("energy_fees", None, "avg_fees_usd"): None,
        ("energy_fees", None, "total_fees_usd"): None,
        ("volume_stats", None, "avg_volume"): None,
        ("volume_stats", None, "min_volume"): None,
        ("volume_stats", None, "max_volume"): None,
    }


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_report_equals_single_analyses(spark, request, folder):
    base = request.getfixturevalue(folder)
    got = stacked(jobs.market_report(spark, base))
    singles = {
        ("row_count", None, "row_count"): jobs.row_count(spark, base).first()[0],
    }
    for coin, value in jobs.avg_price_by_crypto(spark, base).collect():
        singles[("avg_price_by_crypto", coin, "avg_price_usd")] = value
    for region, value in jobs.region_counts(spark, base).collect():
        singles[("region_counts", region, "record_count")] = value
    anomalies, normal = jobs.anomaly_counts(spark, base).first()
    singles[("anomaly_counts", None, "anomalies")] = anomalies
    singles[("anomaly_counts", None, "normal")] = normal
    row = jobs.energy_fees(spark, base).first()
    for name in ("avg_energy_kw", "avg_fees_usd", "total_fees_usd"):
        singles[("energy_fees", None, name)] = row[name]
    row = jobs.volume_stats(spark, base).first()
    for name in ("avg_volume", "min_volume", "max_volume"):
        singles[("volume_stats", None, name)] = row[name]
    assert got.keys() == singles.keys()
    for key, value in singles.items():
        if isinstance(value, float) and math.isnan(value):
            assert math.isnan(got[key]), key
        else:
            assert got[key] == pytest.approx(float(value), rel=1e-12), key


@pytest.mark.parametrize(
    "job,sql",
    [
        (jobs.market_report, report.MARKET_REPORT_SQL),
        (jobs.market_report_cached, report.MARKET_REPORT_CACHED_SQL),
        (jobs.report_profiles_diff, report.REPORT_PROFILES_DIFF_SQL),
        (jobs.market_report_from_csv, jobs.MARKET_REPORT_FROM_CSV_SQL),
    ],
    ids=["baseline", "cached", "diff", "from_csv"],
)
@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_reports_match_duckdb(spark, request, folder, job, sql):
    base = request.getfixturevalue(folder)
    expected = duck(base).execute(sql).fetchall()
    assert_rows_equal([tuple(r) for r in job(spark, base).collect()], expected)


def test_report_reads_records_once(spark, sf_small):
    records = read_table(spark, sf_small, "market_records")
    plan = final_plan(report.market_report(records))
    assert plan.count("FileScan parquet") == 1
    assert "Expand" in plan and "partial_count" in plan
    diff_plan = final_plan(report.compare_profiles(records))
    assert diff_plan.count("FileScan parquet") == 1


def local(path):
    return urlparse(path).path


def test_baseline_job_writes_one_sorted_headed_file(spark, sf_small, scratch):
    records = read_table(spark, sf_small, "market_records")
    run = report.run_report(records, scratch, report.BASELINE)
    files = glob.glob(os.path.join(local(run.avg_price_path), "part-*"))
    assert len(files) == 1
    back = spark.read.option("header", True).csv(run.avg_price_path, inferSchema=True).collect()
    values = [r.avg_price_usd for r in back]
    assert values == sorted(values, reverse=True)
    assert back[0].asDict().keys() == {"crypto_type", "avg_price_usd"}


def test_cached_job_rebalances_caches_and_releases(spark, sf_small, scratch):
    records = read_table(spark, sf_small, "market_records")
    run = report.run_report(records, scratch, report.CACHED, partitions=4)
    assert run.partitions == 4
    assert run.results.count() > 0
    assert spark.sparkContext._jsc.getPersistentRDDs().size() == 0
    for name in glob.glob(os.path.join(local(run.avg_price_path), "part-*")):
        with open(name, encoding="utf-8") as handle:
            assert "crypto_type" not in handle.read()


def test_profiles_diff_marks_only_real_differences(spark):
    got = {(r.analysis, r.group_key, r.metric): r.differs for r in report.compare_profiles(edge_records(spark)).collect()}
    assert got[("avg_price_by_crypto", "Cardano", "avg_price_usd")] is True
    assert got[("avg_price_by_crypto", "Solana", "avg_price_usd")] is False
    assert got[("region_counts", "Asia", "record_count")] is False
    assert sum(got.values()) == 1


def test_report_job_on_empty_records(spark, scratch):
    run = report.run_report(empty_records(spark), scratch, report.BASELINE)
    got = stacked(run.results)
    assert got[("row_count", None, "row_count")] == 0.0
    assert not any(key[0] == "avg_price_by_crypto" for key in got)
    files = glob.glob(os.path.join(local(run.avg_price_path), "part-*"))
    assert len(files) == 1
