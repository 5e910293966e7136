"""Joins of market records with dimension tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from coinframe.schema import EXCHANGE_ATTRIBUTES

# A small side is broadcast to every executor only up to this many rows and
# bytes; above either the join falls back to a shuffled sort-merge join, where
# adaptive execution splits skewed keys.
BROADCAST_ROW_LIMIT = 100_000
BROADCAST_BYTE_LIMIT = 64 << 20


def broadcast_if_small(
    dim: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT, known_rows: int | None = None, max_bytes: int = BROADCAST_BYTE_LIMIT
) -> DataFrame:
    """``dim`` with a broadcast hint when it has at most ``max_rows`` rows of at
    most ``max_bytes`` bytes together.

    The size is measured, not assumed, so a dimension that grows with the data,
    in rows or in the length of its texts, is never shipped whole to every
    executor. ``known_rows`` skips the measurement for a table whose size is
    fixed by construction, such as a literal list.
    """
    if known_rows is not None:
        return F.broadcast(dim) if known_rows <= max_rows else dim
    # Only the rows' sizes reach the one task that adds them up.
    sizes = dim.select(_row_bytes(dim).alias("bytes")).limit(max_rows + 1)
    rows, total = sizes.agg(F.count("*"), F.sum("bytes")).head()
    return F.broadcast(dim) if rows <= max_rows and (total or 0) <= max_bytes else dim


def _row_bytes(df: DataFrame) -> Column:
    """About how many bytes a row takes: 8 per column, and its texts and nested values."""
    total = F.lit(8 * len(df.columns)).cast("long")
    for field in df.schema:
        value = df[f"`{field.name}`"]
        if isinstance(field.dataType, (ArrayType, MapType, StructType)):
            value = F.to_json(F.struct(value))
        elif not isinstance(field.dataType, (BinaryType, StringType)):
            continue
        total += F.coalesce(F.octet_length(value), F.lit(0))
    return total


def enrich(
    df: DataFrame,
    dim: DataFrame,
    on: str = "exchange",
    attributes: list[str] | None = None,
    max_broadcast_rows: int = BROADCAST_ROW_LIMIT,
    dim_rows: int | None = None,
) -> DataFrame:
    """Attach ``attributes`` of ``dim`` to each row of ``df`` by exact ``on`` match.

    Many-to-one left join: every row of ``df`` stays once (``dim`` keys are
    unique), and a null or unknown key gets null attributes. Names match
    exactly; nothing is trimmed or case-folded. ``dim_rows`` states the
    dimension's size when it is known, so it need not be counted.
    """
    attributes = list(EXCHANGE_ATTRIBUTES if attributes is None else attributes)
    side = dim.select(F.col(on).alias("__dim_key"), *attributes)
    side = broadcast_if_small(side, max_broadcast_rows, dim_rows)
    joined = df.join(side, df[on] == side["__dim_key"], "left")
    return joined.drop("__dim_key")


def unmatched_keys(
    df: DataFrame,
    dim: DataFrame,
    on: str = "exchange",
    name: str = "record_count",
    max_broadcast_rows: int = BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """Rows of ``df`` per ``on`` value that has no row in ``dim``, largest
    first: what an ``enrich`` leaves without attributes.

    A null key never matches, so it forms its own group. The dimension is
    broadcast after a size check, the anti-join needs no shuffle of ``df``,
    and the count combines map-side.
    """
    keys = broadcast_if_small(dim.select(F.col(on).alias("__dim_key")).distinct(), max_broadcast_rows)
    missing = df.select(on).join(keys, F.col(on) == keys["__dim_key"], "left_anti")
    counts = missing.groupBy(on).agg(F.count(F.lit(1)).alias(name))
    return counts.orderBy(F.col(name).desc(), F.col(on).asc_nulls_last())


# DuckDB statement stating what enrich returns over the two views.
ENRICH_EXCHANGE_SQL = """
SELECT m.record_id, m.exchange, e.founded_year, e.hq, e.regulated
FROM market_records m LEFT JOIN exchange_profiles e ON m.exchange = e.exchange
"""
ENRICHED_RECORDS_SQL = """
SELECT m.*, e.founded_year, e.hq, e.regulated
FROM market_records m LEFT JOIN exchange_profiles e ON m.exchange = e.exchange
"""
UNKNOWN_EXCHANGES_SQL = """
SELECT m.exchange, count(*) AS record_count
FROM market_records m
WHERE NOT EXISTS (SELECT 1 FROM exchange_profiles e WHERE e.exchange = m.exchange)
GROUP BY m.exchange ORDER BY record_count DESC, m.exchange NULLS LAST
"""
