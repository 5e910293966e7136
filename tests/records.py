"""Small hand-built market tables for tests."""

from __future__ import annotations

from datetime import datetime

from coinframe.schema import RECORD_SCHEMA

NAN = float("nan")


def record(record_id, crypto_type, region, price, anomaly, volume, fees, energy, exchange="Veldex"):
    return (
        record_id,
        datetime(2025, 1, 1, 0, record_id % 60),
        crypto_type,
        exchange,
        region,
        price,
        volume,
        100.0,
        fees,
        anomaly,
        energy,
    )


# Nulls in every analysed column, a tie in region counts, a rounding half
# (0.125) and a coin whose prices are all null.
EDGE_ROWS = [
    record(1, "Bitcoin", "Asia", 10.0, True, 100.0, 1.0, 100.0),
    record(2, "Bitcoin", "Asia", 20.5, False, 300.0, 2.0, 200.0),
    record(3, "Solana", "Europe", 0.125, True, 50.0, 3.0, None),
    record(4, "Solana", "Europe", None, None, None, None, 300.0),
    record(5, "Cardano", None, None, False, 150.0, 4.0, 400.0),
    record(6, None, "Africa", 5.0, True, 400.0, 5.0, 500.0),
]


def edge_records(spark):
    return spark.createDataFrame(EDGE_ROWS, RECORD_SCHEMA)


def empty_records(spark):
    return spark.createDataFrame([], RECORD_SCHEMA)
