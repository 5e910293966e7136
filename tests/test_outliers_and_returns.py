"""Volume outliers, exact quantiles and the correlation of returns."""

from __future__ import annotations

import random
from datetime import datetime

import numpy as np
import pytest

from coinframe.operators import outliers, returns
from coinframe.plans import jobs
from coinframe.schema import RECORD_SCHEMA
from tests.conftest import assert_rows_equal, duck
from tests.records import empty_records, record


@pytest.mark.parametrize("folder", ["sf_small", "sf_medium", "odd_dir"])
@pytest.mark.parametrize(
    "job,sql",
    [(jobs.market_volume_outliers, outliers.VOLUME_OUTLIERS_SQL), (jobs.coin_return_correlation, returns.RETURN_CORRELATION_SQL)],
    ids=["outliers", "correlation"],
)
def test_equals_duckdb(spark, request, folder, job, sql):
    base = request.getfixturevalue(folder)
    assert_rows_equal(job(spark, base).collect(), duck(base).execute(sql).fetchall())


def test_quantiles_across_many_stretches(spark, scratch):
    draw = random.Random(3)
    groups = {"hot": [float(draw.randint(0, 900)) for _ in range(5000)], "one": [4.0], "two": [1.0, 2.0], "same": [7.0] * 9}
    rows = [(g, v) for g, values in groups.items() for v in values] + [("none", None), (None, 3.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    shares = {"low": 0.25, "mid": 0.5, "high": 0.9, "top": 1.0}
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # keeps all partitions, however small
    try:
        got = outliers.exact_quantiles(df, "g", "v", shares, scratch).where("g IS NOT NULL").collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert spark.read.parquet(scratch).where("group = 'hot'").select("stretch").distinct().count() > 3
    assert_rows_equal(got, [(g, *map(float, np.quantile(values, list(shares.values())))) for g, values in groups.items()])


def test_returns_need_two_days_in_a_row(spark):
    prices = {"A": {1: 10.0, 2: 20.0, 3: 10.0, 5: 1.0}, "B": {1: 5.0, 2: 10.0, 3: 5.0}, "C": {1: 1.0, 2: 2.0, 3: 4.0}, "D": {2: 0.0, 3: 1.0}}
    rows = []
    for coin, days in prices.items():
        for day, price in days.items():
            row = record(len(rows), coin, "Asia", price, True, 1.0, 1.0, 1.0)
            rows.append((row[0], datetime(2025, 1, day), *row[2:]))
    records = spark.createDataFrame(rows * 2, RECORD_SCHEMA)
    got = returns.return_correlation(records).collect()
    none = [(a, "D", 0, None) for a in "ABC"]
    assert_rows_equal(got, [("A", "B", 2, 1.0), ("A", "C", 2, None), ("B", "C", 2, None), *none])


def test_without_records(spark, scratch):
    assert returns.return_correlation(empty_records(spark)).count() == 0
    assert outliers.volume_outliers(empty_records(spark), scratch).count() == 0
