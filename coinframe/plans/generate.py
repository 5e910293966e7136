"""Reproducible synthetic market tables of any size.

Each value is a pure function of (seed, record_id) (see
``coinframe.functions.draws``), so the table is the same on any cluster
layout and any partitioning, and generation is a single narrow projection
over ``spark.range``: no shuffle, no driver-side rows. The exchange
attributes come from the fixed six-row exchange list through a broadcast
join whose size is known up front.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coinframe.functions import draws
from coinframe.functions.rounding import quantize
from coinframe.operators.joins import enrich
from coinframe.schema import COINS, EXCHANGE_SCHEMA, EXCHANGES, EXPORT_COLUMNS, PRICE_BANDS, REGIONS

DEFAULT_SEED = 42
# Synthetic timestamps: whole minutes from 2025-01-01 00:00 to 2025-12-31 00:00.
TIMESTAMP_START = "2025-01-01 00:00:00"
TIMESTAMP_MINUTES = 524_161
# Uniform measures: (low, high, decimal places).
HASH_RATE_RANGE = (50.0, 300.0, 1)
FEE_RANGE = (1.0, 50.0, 2)
ENERGY_RANGE = (100.0, 2000.0, 1)
# Traded volume is the price times a uniform factor in this range.
VOLUME_FACTOR_RANGE = (10.0, 10000.0)
# Rows per generated partition when none is given.
ROWS_PER_PARTITION = 2_000_000


def distinct_ids(records: DataFrame, column: str = "record_id") -> int:
    """Number of distinct ids in ``records``: the size of a synthetic table
    that matches an observed one."""
    return int(records.agg(F.count_distinct(column)).first()[0])


def record_ids(spark: SparkSession, n: int, partitions: int | None = None) -> DataFrame:
    """Dense ``record_id`` values 1 to ``n`` over ``partitions`` partitions."""
    if partitions is None:
        partitions = max(spark.sparkContext.defaultParallelism, math.ceil(n / ROWS_PER_PARTITION))
    return spark.range(1, n + 1, numPartitions=max(1, partitions)).select(F.col("id").alias("record_id"))


def random_minute(u: Column) -> Column:
    """Whole-minute timestamp_ntz over the synthetic year, each minute equally likely."""
    offset = F.floor(u * F.lit(float(TIMESTAMP_MINUTES)))
    return F.timestamp_add("MINUTE", offset, F.lit(TIMESTAMP_START).cast("timestamp_ntz"))


def random_measure(u: Column, low: float, high: float, digits: int) -> Column:
    """Uniform value on [low, high] fixed to ``digits`` decimal places."""
    return quantize(draws.between(u, low, high), digits)


def random_price(u: Column, coin: Column, digits: int = 2) -> Column:
    """Uniform price within the band of ``coin``, fixed to ``digits`` places."""
    low = high = None
    for name, (lo, hi) in PRICE_BANDS.items():
        low = (F.when if low is None else low.when)(coin == F.lit(name), F.lit(lo))
        high = (F.when if high is None else high.when)(coin == F.lit(name), F.lit(hi))
    return quantize(draws.between(u, low, high), digits)


def random_volume(u: Column, price: Column, digits: int = 2) -> Column:
    """Rounded ``price`` times a uniform factor, fixed to ``digits`` places."""
    low, high = VOLUME_FACTOR_RANGE
    return quantize(price * draws.between(u, low, high), digits)


# Draw groups: each record's ten draws come from five hashes, two words each.
# Group name -> the columns drawn from its low and high word.
DRAW_GROUPS = {
    "when": ["timestamp", "crypto_type"],
    "where": ["exchange", "region"],
    "network": ["is_anomaly", "hash_rate_ths"],
    "costs": ["blockchain_fees_usd", "energy_consumption_kw"],
    "market": ["price_usd", "volume_usd"],
}


def synthetic_columns(ids: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """The eleven record columns drawn for each ``record_id`` of ``ids``."""
    rid = F.col("record_id")
    # Hashes first, in their own projection, so each is computed once per row.
    hashed = ids.select("record_id", *[draws.hash64(seed, g, rid).alias(f"__{g}") for g in DRAW_GROUPS])

    def u(column: str) -> Column:
        for group, columns in DRAW_GROUPS.items():
            if column in columns:
                return draws.word(F.col(f"__{group}"), columns.index(column))
        raise KeyError(column)

    drawn = hashed.select(
        "record_id",
        random_minute(u("timestamp")).alias("timestamp"),
        draws.choice(u("crypto_type"), COINS).alias("crypto_type"),
        draws.choice(u("exchange"), [e[0] for e in EXCHANGES]).alias("exchange"),
        draws.choice(u("region"), REGIONS).alias("region"),
        (u("is_anomaly") < F.lit(0.5)).alias("is_anomaly"),
        random_measure(u("hash_rate_ths"), *HASH_RATE_RANGE).alias("hash_rate_ths"),
        random_measure(u("blockchain_fees_usd"), *FEE_RANGE).alias("blockchain_fees_usd"),
        random_measure(u("energy_consumption_kw"), *ENERGY_RANGE).alias("energy_consumption_kw"),
        u("price_usd").alias("__u_price"),
        u("volume_usd").alias("__u_volume"),
    )
    priced = drawn.withColumn("price_usd", random_price(F.col("__u_price"), F.col("crypto_type")))
    return priced.withColumn("volume_usd", random_volume(F.col("__u_volume"), F.col("price_usd"))).drop(
        "__u_price", "__u_volume"
    )


def exchange_list(spark: SparkSession) -> DataFrame:
    """The fixed six-row exchange dimension of the synthetic table."""
    return spark.createDataFrame(EXCHANGES, EXCHANGE_SCHEMA)


def generate_market(
    spark: SparkSession,
    n: int,
    seed: int = DEFAULT_SEED,
    partitions: int | None = None,
) -> DataFrame:
    """The fourteen-column synthetic market table with ``n`` records."""
    records = synthetic_columns(record_ids(spark, n, partitions), seed)
    enriched = enrich(records, exchange_list(spark), dim_rows=len(EXCHANGES))
    return enriched.select(*EXPORT_COLUMNS)


# DuckDB statement stating the dense record ids sized by market_records.
RECORD_IDS_SQL = "SELECT range + 1 AS record_id FROM range((SELECT count(DISTINCT record_id) FROM market_records))"
