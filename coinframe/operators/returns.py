"""Daily price returns per coin, and how they move together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coinframe.operators.candles import daily_candles


def daily_returns(records: DataFrame) -> DataFrame:
    """``crypto_type, day, return``: each day's closing price against that of the
    calendar day before, minus 1, to 9 decimal places.

    Closes are those of ``daily_candles``; zero and negative ones are no closes. A
    day without a close on it and on the day before has no return.
    """
    closes = daily_candles(records).where("crypto_type IS NOT NULL AND close_usd > 0").select("crypto_type", "day", "close_usd")
    # A coin has one row per day here, so its window stays short.
    before = Window.partitionBy("crypto_type").orderBy("day")
    paired = closes.withColumn("last", F.lag(F.struct("day", "close_usd")).over(before))
    return paired.where("last.day = date_sub(day, 1)").selectExpr(
        "crypto_type", "day", "round(close_usd / last.close_usd - 1, 9) AS return"
    )


def return_correlation(records: DataFrame) -> DataFrame:
    """Pearson's correlation of the daily returns of every two coins.

    Every pair of coin names in the records has a row, ``coin_a`` before ``coin_b``
    by code point. ``common_days`` counts the days on which both have a return, and
    only those enter. With fewer than two, or if one coin's returns are all equal
    on them, the correlation is null.
    """
    returns = daily_returns(records)
    a = returns.selectExpr("crypto_type AS coin_a", "day", "return AS a")
    b = returns.selectExpr("crypto_type AS coin_b", "day", "return AS b")
    # Spark's corr fails on equal values in ANSI mode.
    correlation = F.try_divide(F.covar_pop("a", "b"), F.stddev_pop("a") * F.stddev_pop("b"))
    varied = (F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))
    shared = a.join(b, "day").where("coin_a < coin_b").groupBy("coin_a", "coin_b").agg(
        F.count(F.lit(1)).alias("common_days"),
        F.when(varied, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), correlation))).alias("correlation"),
    )
    # The result itself has a row for every pair of names, with or without returns.
    coins = records.select("crypto_type").where("crypto_type IS NOT NULL").distinct()
    pairs = coins.toDF("coin_a").join(coins.toDF("coin_b"), F.col("coin_a") < F.col("coin_b"))
    return pairs.join(shared, ["coin_a", "coin_b"], "left").na.fill(0, ["common_days"])


RETURN_CORRELATION_SQL = """
WITH once AS (SELECT DISTINCT * FROM market_records WHERE timestamp IS NOT NULL AND crypto_type IS NOT NULL),
closes AS (
  SELECT crypto_type, CAST(timestamp AS DATE) AS day,
    last(price_usd ORDER BY timestamp, record_id) FILTER (WHERE price_usd IS NOT NULL AND NOT isnan(price_usd)) AS price
  FROM once GROUP BY ALL
),
returns AS (
  SELECT t.crypto_type, t.day, round(t.price / y.price - 1, 9) AS change
  FROM closes t JOIN closes y ON t.crypto_type = y.crypto_type AND y.day = t.day - 1
  WHERE t.price > 0 AND y.price > 0
),
shared AS (
  SELECT a.crypto_type AS coin_a, b.crypto_type AS coin_b, count(*) AS common_days,
    CASE WHEN min(a.change) < max(a.change) AND min(b.change) < max(b.change) THEN corr(a.change, b.change) END AS correlation
  FROM returns a JOIN returns b ON a.day = b.day AND a.crypto_type < b.crypto_type GROUP BY ALL
),
coins AS (SELECT DISTINCT crypto_type FROM market_records WHERE crypto_type IS NOT NULL)
SELECT a.crypto_type AS coin_a, b.crypto_type AS coin_b, coalesce(common_days, 0) AS common_days, correlation
FROM coins a JOIN coins b ON a.crypto_type < b.crypto_type
LEFT JOIN shared s ON s.coin_a = a.crypto_type AND s.coin_b = b.crypto_type
"""
