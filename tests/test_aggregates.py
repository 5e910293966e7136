"""The report's analyses on hand-built rows and against DuckDB."""

from __future__ import annotations

import math
import random
from decimal import ROUND_HALF_UP, Decimal

import pytest

from coinframe.operators import aggregates
from coinframe.plans import jobs
from coinframe.schema import RECORD_SCHEMA
from tests.conftest import assert_rows_equal, duck, plan_text
from tests.records import NAN, edge_records, empty_records, record


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_row_count(spark):
    assert rows(aggregates.row_count(edge_records(spark))) == [(6,)]
    assert rows(aggregates.row_count(empty_records(spark))) == [(0,)]


def test_avg_price_baseline_drops_nulls_rounds_and_sorts(spark):
    got = rows(aggregates.avg_price(edge_records(spark)))
    assert got == [("Bitcoin", 15.25), (None, 5.0), ("Solana", 0.13)]


def test_avg_price_raw_keeps_all_null_coin(spark):
    got = rows(aggregates.avg_price(edge_records(spark), digits=None, skip_nulls=False, sort=False))
    assert_rows_equal(got, [("Bitcoin", 15.25), (None, 5.0), ("Solana", 0.125), ("Cardano", None)])


def test_avg_price_nan_sorts_first_and_groups_are_exact(spark):
    data = [
        record(1, "Orvane", "Asia", 3.0, True, 1.0, 1.0, 1.0),
        record(2, "orvane", "Asia", 9.0, True, 1.0, 1.0, 1.0),
        record(3, "Calyx", "Asia", NAN, True, 1.0, 1.0, 1.0),
        record(4, "Calyx", "Asia", 1.0, True, 1.0, 1.0, 1.0),
        record(5, "Orvane ", "Asia", 0.0, True, 1.0, 1.0, 1.0),
    ]
    got = rows(aggregates.avg_price(spark.createDataFrame(data, RECORD_SCHEMA)))
    assert got[0][0] == "Calyx" and math.isnan(got[0][1])
    assert got[1:] == [("orvane", 9.0), ("Orvane", 3.0), ("Orvane ", 0.0)]


def test_flag_counts(spark):
    assert rows(aggregates.flag_counts(edge_records(spark))) == [(3, 2)]
    assert rows(aggregates.flag_counts(empty_records(spark))) == [(0, 0)]


def test_group_counts_sorted_and_raw(spark):
    got = rows(aggregates.group_counts(edge_records(spark)))
    assert got == [("Asia", 2), ("Europe", 2), ("Africa", 1), (None, 1)]
    raw = aggregates.group_counts(edge_records(spark), name="count", sort=False)
    assert raw.columns == ["region", "count"]
    assert_rows_equal(rows(raw), got)


def test_energy_fees(spark):
    assert rows(aggregates.energy_fees(edge_records(spark))) == [(300.0, 3.0, 15.0)]
    assert rows(aggregates.energy_fees(edge_records(spark), digits=None)) == [(300.0, 3.0, 15.0)]
    assert rows(aggregates.energy_fees(empty_records(spark))) == [(None, None, None)]


def test_volume_stats_and_nan(spark):
    assert rows(aggregates.volume_stats(edge_records(spark))) == [(200.0, 50.0, 400.0)]
    data = [record(1, "A", "B", 1.0, True, NAN, 1.0, 1.0), record(2, "A", "B", 1.0, True, 7.5, 1.0, 1.0)]
    avg, low, high = rows(aggregates.volume_stats(spark.createDataFrame(data, RECORD_SCHEMA)))[0]
    assert math.isnan(avg) and math.isnan(high) and low == 7.5
    assert rows(aggregates.volume_stats(empty_records(spark))) == [(None, None, None)]


def test_rounding_half_away_from_zero(spark):
    data = [record(i, "A", "B", p, True, 1.0, 1.0, 1.0) for i, p in enumerate([2.675, 1.005, -0.125], 1)]
    df = spark.createDataFrame(data, RECORD_SCHEMA)
    got = {r[0]: r[1] for r in rows(df.select("price_usd", aggregates.maybe_round("price_usd", 2)))}
    assert got == {2.675: 2.68, 1.005: 1.01, -0.125: -0.13}


def test_aggregates_plan_partial_and_pruned(spark, sf_small):
    plan = plan_text(jobs.avg_price_by_crypto(spark, sf_small))
    assert "partial_avg" in plan
    assert "ReadSchema: struct<crypto_type:string,price_usd:double>" in plan
    assert "IsNotNull(price_usd)" in plan


SQL_CASES = [
    (jobs.row_count, aggregates.ROW_COUNT_SQL, False),
    (jobs.avg_price_by_crypto, aggregates.AVG_PRICE_BY_CRYPTO_SQL, True),
    (jobs.avg_price_by_crypto_raw, aggregates.AVG_PRICE_BY_CRYPTO_RAW_SQL, False),
    (jobs.anomaly_counts, aggregates.ANOMALY_COUNTS_SQL, False),
    (jobs.region_counts, aggregates.REGION_COUNTS_SQL, True),
    (jobs.region_counts_raw, aggregates.REGION_COUNTS_RAW_SQL, False),
    (jobs.energy_fees, aggregates.ENERGY_FEES_SQL, False),
    (jobs.energy_fees_raw, aggregates.ENERGY_FEES_RAW_SQL, False),
    (jobs.volume_stats, aggregates.VOLUME_STATS_SQL, False),
    (jobs.volume_stats_raw, aggregates.VOLUME_STATS_RAW_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_analyses_match_duckdb(spark, request, folder, job, sql, ordered):
    base = request.getfixturevalue(folder)
    got = job(spark, base)
    con = duck(base)
    expected = con.execute(sql).fetchall()
    assert got.columns == [d[0] for d in con.execute(sql).description]
    assert_rows_equal(rows(got), expected, ordered=ordered)


def test_round_matches_shortest_decimal_half_up(spark):
    rng = random.Random(3)
    values = [round(rng.uniform(-1e6, 1e6), rng.randint(1, 6)) for _ in range(15000)]
    values += [x / 1000 for x in range(0, 25000, 5)]
    df = spark.createDataFrame([(v,) for v in values], "x double").select(
        "x", aggregates.maybe_round("x", 2).alias("r2"), aggregates.maybe_round("x", 1).alias("r1")
    )
    for x, r2, r1 in df.collect():
        for digits, got in ((2, r2), (1, r1)):
            expected = float(Decimal(repr(x)).quantize(Decimal(1).scaleb(-digits), rounding=ROUND_HALF_UP))
            assert got == expected, (x, digits, got, expected)
