"""The reproducible synthetic market table."""

from __future__ import annotations

import math
import struct
from datetime import datetime, timedelta

import pytest
import xxhash
from pyspark.sql import functions as F

from coinframe.plans import generate
from coinframe.schema import COINS, EXCHANGES, EXPORT_COLUMNS, PRICE_BANDS, REGIONS
from tests.conftest import assert_rows_equal, duck, plan_text

N = 100_000


@pytest.fixture(scope="module")
def table(spark):
    df = generate.generate_market(spark, N, seed=42).cache()
    yield df
    df.unpersist()


def test_ids_dense_and_columns(table):
    assert table.columns == EXPORT_COLUMNS
    stats = table.agg(F.count("*"), F.count_distinct("record_id"), F.min("record_id"), F.max("record_id")).first()
    assert tuple(stats) == (N, N, 1, N)
    nulls = table.select([F.count_if(F.col(c).isNull()).alias(c) for c in table.columns]).first()
    assert sum(nulls) == 0


def test_domains_and_bounds(table):
    assert {r[0] for r in table.select("crypto_type").distinct().collect()} == set(COINS)
    assert {r[0] for r in table.select("region").distinct().collect()} == set(REGIONS)
    assert {r[0] for r in table.select("exchange").distinct().collect()} == {e[0] for e in EXCHANGES}
    b = table.agg(
        F.min("timestamp"), F.max("timestamp"), F.max(F.second("timestamp")),
        F.min("hash_rate_ths"), F.max("hash_rate_ths"), F.min("blockchain_fees_usd"), F.max("blockchain_fees_usd"),
        F.min("energy_consumption_kw"), F.max("energy_consumption_kw"), F.min("volume_usd"), F.max("volume_usd"),
    ).first()
    assert str(b[0]) >= "2025-01-01 00:00:00" and str(b[1]) <= "2025-12-31 00:00:00" and b[2] == 0
    assert 50 <= b[3] and b[4] <= 300 and 1 <= b[5] and b[6] <= 50 and 100 <= b[7] and b[8] <= 2000
    assert b[9] >= 2.0 and b[10] <= 800_000_000
    for coin, (low, high) in PRICE_BANDS.items():
        lo, hi = table.where(F.col("crypto_type") == coin).agg(F.min("price_usd"), F.max("price_usd")).first()
        assert low <= lo and hi <= high
    attributes = {tuple(r) for r in table.select("exchange", "founded_year", "hq", "regulated").distinct().collect()}
    assert attributes == set(EXCHANGES)


def test_bands(table):
    """Statistics within about four standard errors of their expected values."""
    means = {r[0]: (r[1], r[2]) for r in table.groupBy("crypto_type").agg(F.avg("price_usd"), F.count("*")).collect()}
    for coin, (low, high) in PRICE_BANDS.items():
        mean, k = means[coin]
        assert abs(mean - (low + high) / 2) <= 4 * (high - low) / math.sqrt(12 * k)
    ranking = sorted(means, key=lambda c: -means[c][0])
    assert ranking == ["Bitcoin", "Ethereum", "Solana", "Polkadot", "Cardano"]
    for value, count in table.groupBy("region").count().collect():
        assert abs(count - N / 6) <= 4 * math.sqrt(N / 6 * 5 / 6)
    anomalies = table.where("is_anomaly").count()
    assert abs(anomalies - N / 2) <= 650
    s = table.agg(F.avg("energy_consumption_kw"), F.avg("blockchain_fees_usd"), F.sum("blockchain_fees_usd"), F.avg("volume_usd")).first()
    assert abs(s[0] - 1050) <= 7 and abs(s[1] - 25.5) <= 0.18 and abs(s[2] - 2_550_000) <= 18_000
    assert abs(s[3] - 53_180_000) <= 1_700_000
    minutes = table.agg(F.avg((F.unix_timestamp("timestamp") - F.unix_timestamp(F.lit("2025-01-01 00:00:00"))) / 60)).first()[0]
    assert abs(minutes - 262_080) <= 4 * 151_313 / math.sqrt(N)


def test_same_rows_on_any_partitioning_and_other_seed_differs(spark):
    one = [tuple(r) for r in generate.generate_market(spark, 2000, 42, partitions=1).collect()]
    seven = [tuple(r) for r in generate.generate_market(spark, 2000, 42, partitions=7).collect()]
    assert sorted(one, key=repr) == sorted(seven, key=repr)
    other = [tuple(r) for r in generate.generate_market(spark, 2000, 43, partitions=7).collect()]
    assert sorted(one, key=repr) != sorted(other, key=repr)


def test_generation_has_no_shuffle(spark):
    plan = plan_text(generate.generate_market(spark, 1000))
    assert "Exchange hashpartitioning" not in plan and "Exchange rangepartitioning" not in plan
    assert "BroadcastHashJoin" in plan


def python_table(n: int, seed: int) -> list[tuple]:
    """The synthetic table rebuilt row by row in plain Python."""
    start = datetime(2025, 1, 1)
    dimension = {e[0]: e[1:] for e in EXCHANGES}

    def uniform(record_id: int, column: str) -> float:
        group = next(g for g, columns in generate.DRAW_GROUPS.items() if column in columns)
        h = xxhash.xxh64_intdigest(struct.pack("<i", seed), seed=42)
        h = xxhash.xxh64_intdigest(group.encode(), seed=h)
        h = xxhash.xxh64_intdigest(struct.pack("<q", record_id), seed=h)
        return ((h >> (32 * generate.DRAW_GROUPS[group].index(column))) & 0xFFFFFFFF) / 4294967296.0

    def q(x: float, digits: int) -> float:
        scale = float(10**digits)
        return float(math.floor(x * scale + 0.5)) / scale

    def measure(u: float, low: float, high: float, digits: int) -> float:
        return q(low + u * (high - low), digits)

    rows = []
    for rid in range(1, n + 1):
        def u(column: str, rid: int = rid) -> float:
            return uniform(rid, column)

        coin = COINS[math.floor(u("crypto_type") * len(COINS))]
        exchange = EXCHANGES[math.floor(u("exchange") * len(EXCHANGES))][0]
        low, high = PRICE_BANDS[coin]
        price = measure(u("price_usd"), low, high, 2)
        volume = q(price * (10.0 + u("volume_usd") * (10000.0 - 10.0)), 2)
        rows.append(
            (
                rid,
                start + timedelta(minutes=math.floor(u("timestamp") * generate.TIMESTAMP_MINUTES)),
                coin,
                exchange,
                REGIONS[math.floor(u("region") * len(REGIONS))],
                price,
                volume,
                measure(u("hash_rate_ths"), *generate.HASH_RATE_RANGE),
                measure(u("blockchain_fees_usd"), *generate.FEE_RANGE),
                u("is_anomaly") < 0.5,
                measure(u("energy_consumption_kw"), *generate.ENERGY_RANGE),
                *dimension[exchange],
            )
        )
    return rows


def test_matches_row_by_row_python(spark):
    got = [tuple(r) for r in generate.generate_market(spark, 3000, 42, partitions=5).collect()]
    assert_rows_equal(got, python_table(3000, 42), rel=0.0)


def test_record_ids_match_duckdb(spark, sf_small):
    got = [tuple(r) for r in generate.record_ids(spark, generate.distinct_ids(spark.read.parquet(f"{sf_small}/market_records.parquet"))).collect()]
    assert_rows_equal(got, duck(sf_small).execute(generate.RECORD_IDS_SQL).fetchall())
