"""Column names, types and fixed domains of the market tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The eleven columns of a market record, in documented order.
RECORD_FIELDS = [
    T.StructField("record_id", T.LongType()),
    T.StructField("timestamp", T.TimestampNTZType()),
    T.StructField("crypto_type", T.StringType()),
    T.StructField("exchange", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("price_usd", T.DoubleType()),
    T.StructField("volume_usd", T.DoubleType()),
    T.StructField("hash_rate_ths", T.DoubleType()),
    T.StructField("blockchain_fees_usd", T.DoubleType()),
    T.StructField("is_anomaly", T.BooleanType()),
    T.StructField("energy_consumption_kw", T.DoubleType()),
]
RECORD_SCHEMA = T.StructType(RECORD_FIELDS)
RECORD_COLUMNS = [f.name for f in RECORD_FIELDS]

# Attributes an exchange adds to a record.
EXCHANGE_FIELDS = [
    T.StructField("founded_year", T.IntegerType()),
    T.StructField("hq", T.StringType()),
    T.StructField("regulated", T.BooleanType()),
]
EXCHANGE_SCHEMA = T.StructType([T.StructField("exchange", T.StringType())] + EXCHANGE_FIELDS)
EXCHANGE_ATTRIBUTES = [f.name for f in EXCHANGE_FIELDS]

# The fourteen columns of an enriched record, as exported to CSV.
EXPORT_SCHEMA = T.StructType(RECORD_FIELDS + EXCHANGE_FIELDS)
EXPORT_COLUMNS = [f.name for f in EXPORT_SCHEMA.fields]

# Columns the report's analyses read.
ANALYSIS_COLUMNS = [
    "crypto_type",
    "region",
    "price_usd",
    "is_anomaly",
    "energy_consumption_kw",
    "blockchain_fees_usd",
    "volume_usd",
]

# Domains of the synthetic market table, in draw order.
COINS = ["Bitcoin", "Ethereum", "Solana", "Cardano", "Polkadot"]
REGIONS = ["North America", "Europe", "Asia", "South America", "Africa", "Oceania"]

# Fixed exchange list of the synthetic table: name, founded_year, hq, regulated.
EXCHANGES = [
    ("Binance", 2017, "Cayman Islands", True),
    ("Coinbase", 2012, "USA", True),
    ("Kraken", 2011, "USA", True),
    ("FTX", 2019, "Bahamas", False),
    ("KuCoin", 2017, "Seychelles", False),
    ("Bybit", 2018, "Dubai", False),
]

# Price band (low, high) per coin of the synthetic table, in USD.
PRICE_BANDS = {
    "Bitcoin": (20000.0, 80000.0),
    "Ethereum": (1300.0, 4800.0),
    "Solana": (10.0, 120.0),
    "Cardano": (0.2, 0.8),
    "Polkadot": (3.0, 15.0),
}
