"""The report's analyses as grouped and global aggregates.

Each function returns a lazy DataFrame. Spark plans every one as a partial
aggregate inside each task followed by a final aggregate after a small
shuffle, so a skewed group (one coin holding a third of all rows) is
combined map-side and never lands whole in one task. ``digits=None`` turns
rounding off; rounding, when on, applies after aggregating.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coinframe.functions.rounding import duckdb_round_sql as _duck_round
from coinframe.functions.rounding import maybe_round


def row_count(df: DataFrame) -> DataFrame:
    """One row, ``row_count``: every row counted, repeated rows included."""
    return df.agg(F.count(F.lit(1)).alias("row_count"))


def avg_price(
    df: DataFrame,
    by: str = "crypto_type",
    value: str = "price_usd",
    digits: int | None = 2,
    skip_nulls: bool = True,
    sort: bool = True,
    name: str = "avg_price_usd",
) -> DataFrame:
    """Mean ``value`` per exact ``by`` string; a null key is its own group.

    ``skip_nulls`` drops null values first, so a group whose values are all
    null has no row; otherwise such a group stays with a null mean. A NaN
    value makes its group's mean NaN. ``sort`` orders by the mean
    descending (NaN first, then the key for a stable order among ties).
    """
    rows = df.select(by, value)
    if skip_nulls:
        rows = rows.where(F.col(value).isNotNull())
    result = rows.groupBy(by).agg(maybe_round(F.avg(value), digits).alias(name))
    return result.orderBy(*avg_price_order(name, by)) if sort else result


def avg_price_order(name: str = "avg_price_usd", by: str = "crypto_type") -> list:
    """Sort order of ``avg_price`` results: mean descending (NaN first,
    nulls last), then the key."""
    return [F.col(name).desc_nulls_last(), F.col(by).asc_nulls_last()]


def avg_price_schema(name: str = "avg_price_usd", by: str = "crypto_type") -> T.StructType:
    """Schema of ``avg_price`` results, for reading them back from files."""
    return T.StructType([T.StructField(by, T.StringType()), T.StructField(name, T.DoubleType())])


def flag_counts(df: DataFrame, flag: str = "is_anomaly") -> DataFrame:
    """One row, ``anomalies`` and ``normal``: rows whose flag is true and
    false, in one pass. A null flag counts in neither."""
    return df.agg(
        F.count_if(F.col(flag)).alias("anomalies"),
        F.count_if(~F.col(flag)).alias("normal"),
    )


def group_counts(df: DataFrame, by: str = "region", name: str = "record_count", sort: bool = True) -> DataFrame:
    """Rows per exact ``by`` value, a null key being its own group; ``sort``
    orders by count descending, then by key."""
    result = df.groupBy(by).agg(F.count(F.lit(1)).alias(name))
    if sort:
        result = result.orderBy(F.col(name).desc(), F.col(by).asc_nulls_last())
    return result


def energy_fees(df: DataFrame, digits: int | None = 2) -> DataFrame:
    """One row: mean energy use, mean fee and total fees over non-null values."""
    return df.agg(
        maybe_round(F.avg("energy_consumption_kw"), digits).alias("avg_energy_kw"),
        maybe_round(F.avg("blockchain_fees_usd"), digits).alias("avg_fees_usd"),
        maybe_round(F.sum("blockchain_fees_usd"), digits).alias("total_fees_usd"),
    )


def volume_stats(df: DataFrame, digits: int | None = 2) -> DataFrame:
    """One row: mean, minimum and maximum traded volume over non-null values.

    NaN sorts above every number in Spark, so it wins ``max`` and is passed
    over by ``min`` unless every value is NaN.
    """
    return df.agg(
        maybe_round(F.avg("volume_usd"), digits).alias("avg_volume"),
        maybe_round(F.min("volume_usd"), digits).alias("min_volume"),
        maybe_round(F.max("volume_usd"), digits).alias("max_volume"),
    )


# DuckDB statements stating each analysis over the market_records view.
ROW_COUNT_SQL = "SELECT count(*) AS row_count FROM market_records"
AVG_PRICE_BY_CRYPTO_SQL = f"""
SELECT crypto_type, {_duck_round("avg(price_usd)", 2)} AS avg_price_usd
FROM market_records WHERE price_usd IS NOT NULL
GROUP BY crypto_type ORDER BY avg_price_usd DESC NULLS LAST, crypto_type NULLS LAST
"""
AVG_PRICE_BY_CRYPTO_RAW_SQL = """
SELECT crypto_type, avg(price_usd) AS avg_price_usd FROM market_records GROUP BY crypto_type
"""
ANOMALY_COUNTS_SQL = """
SELECT count(*) FILTER (WHERE is_anomaly) AS anomalies,
       count(*) FILTER (WHERE NOT is_anomaly) AS normal
FROM market_records
"""
REGION_COUNTS_SQL = """
SELECT region, count(*) AS record_count FROM market_records
GROUP BY region ORDER BY record_count DESC, region NULLS LAST
"""
REGION_COUNTS_RAW_SQL = 'SELECT region, count(*) AS "count" FROM market_records GROUP BY region'
ENERGY_FEES_SQL = f"""
SELECT {_duck_round("avg(energy_consumption_kw)", 2)} AS avg_energy_kw,
       {_duck_round("avg(blockchain_fees_usd)", 2)} AS avg_fees_usd,
       {_duck_round("sum(blockchain_fees_usd)", 2)} AS total_fees_usd
FROM market_records
"""
ENERGY_FEES_RAW_SQL = """
SELECT avg(energy_consumption_kw) AS avg_energy_kw, avg(blockchain_fees_usd) AS avg_fees_usd,
       sum(blockchain_fees_usd) AS total_fees_usd
FROM market_records
"""
VOLUME_STATS_SQL = f"""
SELECT {_duck_round("avg(volume_usd)", 2)} AS avg_volume,
       {_duck_round("min(volume_usd) FILTER (WHERE NOT isnan(volume_usd))", 2)} AS min_volume,
       {_duck_round("max(volume_usd)", 2)} AS max_volume
FROM market_records
"""
VOLUME_STATS_RAW_SQL = """
SELECT avg(volume_usd) AS avg_volume, min(volume_usd) FILTER (WHERE NOT isnan(volume_usd)) AS min_volume,
       max(volume_usd) AS max_volume
FROM market_records
"""
