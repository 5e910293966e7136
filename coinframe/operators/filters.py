"""Row filters over market records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def drop_nulls(df: DataFrame, column: str = "price_usd") -> DataFrame:
    """Rows whose ``column`` is not null. NaN is not null, so it stays.

    The predicate reaches the Parquet scan as an ``IsNotNull`` pushed filter.
    """
    return df.where(F.col(column).isNotNull())


def where_flag(df: DataFrame, column: str = "is_anomaly", value: bool = True) -> DataFrame:
    """Rows whose boolean ``column`` equals ``value``; a null flag equals neither."""
    return df.where(F.col(column) == F.lit(bool(value)))


# DuckDB statements stating what the filters return over the market_records view.
FILTER_NOT_NULL_SQL = "SELECT * FROM market_records WHERE price_usd IS NOT NULL"
FILTER_FLAG_SQL = "SELECT * FROM market_records WHERE is_anomaly = true"
