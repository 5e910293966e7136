"""Daily candles, exchange ranks and the jobs that changed hands of cached rows."""

from __future__ import annotations

import pytest

from coinframe.operators import candles
from coinframe.plans import jobs
from tests.conftest import assert_rows_equal, duck


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
@pytest.mark.parametrize(
    "job,sql",
    [(jobs.market_daily_candles, candles.DAILY_CANDLES_SQL), (jobs.exchange_volume_ranking, candles.VOLUME_RANKING_SQL)],
    ids=["candles", "ranking"],
)
def test_equals_duckdb(spark, request, folder, job, sql):
    base = request.getfixturevalue(folder)
    assert_rows_equal(job(spark, base).collect(), duck(base).execute(sql).fetchall())


def test_cached_records_are_released(spark, sf_small):
    found = jobs.cache_materialize(spark, sf_small)
    assert found.count() == spark.read.parquet(f"{sf_small}/market_records.parquet").count()
    assert spark.sparkContext._jsc.getPersistentRDDs().isEmpty()
