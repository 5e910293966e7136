"""Market summaries over records that count once: daily candles and exchange ranks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coinframe.functions.rounding import round_half_away
from coinframe.operators.joins import enrich


def _number(name: str) -> Column:
    """The column without NaN."""
    return F.when(~F.isnan(name), F.col(name))


def daily_candles(records: DataFrame) -> DataFrame:
    """Price candle and volume per exact coin name and calendar day.

    Copies of a record count once; records without a timestamp are left out.
    Null and NaN prices are no prices. At equal times the lowest record id
    opens the day and the highest closes it.
    """
    once = records.where("timestamp IS NOT NULL").dropDuplicates(["record_id"])
    price, moment = _number("price_usd"), F.struct("timestamp", "record_id")
    priced = F.when(price.isNotNull(), moment)
    return once.groupBy("crypto_type", F.to_date("timestamp").alias("day")).agg(
        F.min_by(price, priced).alias("open_usd"),
        F.max(price).alias("high_usd"),
        F.min(price).alias("low_usd"),
        F.max_by(price, priced).alias("close_usd"),
        F.sum(_number("volume_usd")).alias("volume_usd"),
        F.count("*").alias("record_count"),
    )


def volume_ranking(records: DataFrame, exchanges: DataFrame) -> DataFrame:
    """Exchanges by traded volume, with their share of all volume and attributes.

    Copies of a record count once; null and NaN volumes add nothing. Names are
    exact and null is an exchange of its own. Equal totals share a rank.
    """
    once = records.select("record_id", "exchange", "volume_usd").dropDuplicates(["record_id"])
    totals = once.groupBy("exchange").agg(
        round_half_away(F.coalesce(F.sum(_number("volume_usd")), F.lit(0.0)), 2).alias("total_volume_usd"),
        F.count("*").alias("record_count"),
    )
    # One row per exchange is left, so one task can rank them.
    everything = F.sum("total_volume_usd").over(Window.partitionBy())
    ranked = totals.select(
        "exchange",
        "total_volume_usd",
        F.when(everything != 0, F.col("total_volume_usd") / everything).alias("volume_share"),
        F.rank().over(Window.orderBy(F.desc("total_volume_usd"))).cast("long").alias("volume_rank"),
        "record_count",
    )
    return enrich(ranked, exchanges)


DAILY_CANDLES_SQL = """
WITH once AS (SELECT DISTINCT * FROM market_records WHERE timestamp IS NOT NULL),
clean AS (SELECT *, CASE WHEN NOT isnan(price_usd) THEN price_usd END AS price,
  CASE WHEN NOT isnan(volume_usd) THEN volume_usd END AS volume FROM once)
SELECT crypto_type, CAST(timestamp AS DATE) AS day,
  first(price ORDER BY timestamp, record_id) FILTER (WHERE price IS NOT NULL) AS open_usd,
  max(price) AS high_usd, min(price) AS low_usd,
  last(price ORDER BY timestamp, record_id) FILTER (WHERE price IS NOT NULL) AS close_usd,
  sum(volume) AS volume_usd, count(*) AS record_count
FROM clean GROUP BY ALL
"""

VOLUME_RANKING_SQL = """
WITH once AS (SELECT DISTINCT record_id, exchange, volume_usd FROM market_records),
totals AS (SELECT exchange, round(coalesce(sum(volume_usd) FILTER (WHERE NOT isnan(volume_usd)), 0), 2) AS total,
  count(*) AS record_count FROM once GROUP BY exchange)
SELECT t.exchange, total, total / nullif(sum(total) OVER (), 0) AS volume_share, rank() OVER (ORDER BY total DESC) AS volume_rank,
  record_count, founded_year, hq, regulated
FROM totals t LEFT JOIN exchange_profiles p ON t.exchange = p.exchange
"""
