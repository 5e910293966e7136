"""Total orders and top-k previews of market records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sort_desc(df: DataFrame, by: str = "price_usd", tiebreak: tuple[str, ...] = ("record_id",)) -> DataFrame:
    """All rows by ``by`` descending, NaN first and nulls last, ties ascending
    by ``tiebreak``.

    A global sort range-partitions on the whole sort key, so a hot ``by``
    value is still split across tasks by the tiebreak columns.
    """
    return df.orderBy(F.col(by).desc_nulls_last(), *[F.col(c).asc_nulls_last() for c in tiebreak])


def preview(
    df: DataFrame,
    n: int = 20,
    by: str = "volume_usd",
    tiebreak: tuple[str, ...] = ("record_id",),
) -> DataFrame:
    """The first ``n`` rows of ``sort_desc``; planned as a top-k
    (``TakeOrderedAndProject``), so each task keeps only ``n`` rows."""
    return sort_desc(df, by, tiebreak).limit(n)


# DuckDB statements stating the orders over the market_records view.
SORT_DESC_SQL = "SELECT * FROM market_records ORDER BY price_usd DESC NULLS LAST, record_id"
PREVIEW_TOP_SQL = "SELECT * FROM market_records ORDER BY volume_usd DESC NULLS LAST, record_id LIMIT 20"
