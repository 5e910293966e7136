"""Per-row rounding of market measures."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinframe.functions.rounding import duckdb_round_sql, round_half_away


def round_measures(
    df: DataFrame,
    columns: tuple[str, ...] = ("price_usd", "volume_usd"),
    digits: int = 2,
    keep: tuple[str, ...] = ("record_id",),
) -> DataFrame:
    """``keep`` columns plus each of ``columns`` rounded to ``digits`` places,
    halves away from zero; one output row per input row."""
    return df.select(*keep, *[round_half_away(F.col(c), digits).alias(c) for c in columns])


# DuckDB statement stating round_measures at one digit over market_records.
ROUND_MEASURES_SQL = f"""
SELECT record_id, {duckdb_round_sql("price_usd", 1)} AS price_usd, {duckdb_round_sql("volume_usd", 1)} AS volume_usd
FROM market_records
"""
