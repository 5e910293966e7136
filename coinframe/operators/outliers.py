"""Exact quantiles of groups of any size, and trades unusually large for their coin.

Collecting a group's values to find its quartiles would hold a coin with a third of
all trades in one task. Instead the distinct values of all groups are counted and
range-partitioned in order. Row counts per group and stretch of that order tell
which stretch holds a wanted rank, and only those stretches are counted through.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coinframe.functions.rounding import round_half_away
from coinframe.operators.joins import broadcast_if_small
from coinframe.sources.workspace import materialize


def exact_quantiles(df: DataFrame, group: str, value: str, quantiles: dict[str, float], work_dir: str) -> DataFrame:
    """``group`` and one column per entry of ``quantiles`` (name to share).

    With a group's ``n`` values in ascending order, the quantile ``p`` lies at place
    ``p * (n - 1)``, counted from 0, interpolated linearly between neighbours. Null
    values are left out, as are groups without a value. The sorted values are
    kept in the new folder ``work_dir``.
    """
    given = df.select(F.col(group).alias("group"), F.col(value).alias("value")).where("value IS NOT NULL")
    counts = given.groupBy("group", "value").agg(F.count(F.lit(1)).alias("rows"))
    # Partitions follow the order of values, so their ids do too.
    ordered = counts.repartitionByRange("group", "value").withColumn("stretch", F.spark_partition_id())
    ordered = materialize(ordered, work_dir)

    whole = Window.partitionBy("group")
    ranks = ", ".join(f"CAST({side}({p}D * (n - 1)) AS BIGINT)" for p in quantiles.values() for side in ("floor", "ceil"))
    stretches = (
        ordered.groupBy("group", "stretch")
        .agg(F.sum("rows").alias("rows"))
        .withColumn("n", F.sum("rows").over(whole))
        .withColumn("start", F.sum("rows").over(whole.orderBy("stretch")) - F.col("rows"))
        .selectExpr(
            "group", "stretch", "n", "start",
            f"filter(array_distinct(array({ranks})), r -> r >= start AND r < start + rows) AS ranks",
        )
        .where("size(ranks) > 0")
    )
    in_stretch = Window.partitionBy("group", "stretch").orderBy("value")
    found = (
        ordered.join(broadcast_if_small(stretches), ["group", "stretch"])
        .withColumn("end", F.col("start") + F.sum("rows").over(in_stretch))
        .selectExpr("group", "n", "value", "explode(filter(ranks, r -> r >= end - rows AND r < end)) AS rank")
        .groupBy("group", "n")
        .agg(F.map_from_entries(F.collect_list(F.struct("rank", "value"))).alias("at"))
    )
    columns = []
    for name, p in quantiles.items():
        place = f"({p}D * (n - 1))"
        low, high = (f"at[CAST({side}({place}) AS BIGINT)]" for side in ("floor", "ceil"))
        columns.append(f"{low} + ({high} - {low}) * ({place} - floor({place})) AS `{name}`")
    return found.selectExpr(f"group AS `{group}`", *columns)


def volume_outliers(records: DataFrame, work_dir: str, reach: float = 1.5) -> DataFrame:
    """Records whose volume lies above their coin's limit: the upper quartile plus
    ``reach`` times the distance between the quartiles, rounded to 6 places.

    Copies of a record count once. Records without a coin or a volume (null or NaN)
    are left out; zero is a volume. The upstream flag is shown and plays no part.
    """
    traded = records.where("crypto_type IS NOT NULL AND volume_usd IS NOT NULL AND NOT isnan(volume_usd)")
    once = traded.select("record_id", "crypto_type", "volume_usd").distinct()
    quartiles = exact_quantiles(once, "crypto_type", "volume_usd", {"q1": 0.25, "q3": 0.75}, work_dir)
    limit = round_half_away(F.col("q3") + F.lit(reach) * (F.col("q3") - F.col("q1")), 6)
    limits = broadcast_if_small(quartiles.select("crypto_type", limit.alias("limit_usd")))
    above = traded.join(limits, "crypto_type").where("volume_usd > limit_usd")
    return above.select(
        "record_id", "timestamp", "crypto_type", "exchange", "volume_usd", "limit_usd", "is_anomaly"
    ).distinct()


VOLUME_OUTLIERS_SQL = """
WITH once AS (
  SELECT DISTINCT record_id, timestamp, crypto_type, exchange, volume_usd, is_anomaly FROM market_records
  WHERE crypto_type IS NOT NULL AND volume_usd IS NOT NULL AND NOT isnan(volume_usd)
),
quartiles AS (
  SELECT crypto_type, quantile_cont(volume_usd, 0.25) AS q1, quantile_cont(volume_usd, 0.75) AS q3
  FROM once GROUP BY crypto_type
),
limits AS (SELECT crypto_type, round(q3 + 1.5 * (q3 - q1), 6) AS limit_usd FROM quartiles)
SELECT record_id, timestamp, crypto_type, exchange, volume_usd, limit_usd, is_anomaly
FROM once JOIN limits USING (crypto_type) WHERE volume_usd > limit_usd
"""
