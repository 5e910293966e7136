"""Decimal rounding of double columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_away(col: Column | str, digits: int) -> Column:
    """Round a double to ``digits`` places, halves away from zero.

    Spark's ``round`` converts the double to its shortest decimal form and
    rounds that with HALF_UP, so 2.675 becomes 2.68 and -0.25 becomes -0.3
    at one digit. NaN, infinities and null pass through unchanged.
    """
    return F.round(col, digits)


def maybe_round(col: Column | str, digits: int | None) -> Column:
    """``round_half_away`` when ``digits`` is set, else the column as it is."""
    column = F.col(col) if isinstance(col, str) else col
    return column if digits is None else round_half_away(column, digits)


def quantize(col: Column, digits: int) -> Column:
    """Nearest multiple of 10**-digits as ``floor(x * 10**d + 0.5) / 10**d``.

    Pure double arithmetic, so every engine gets the same bits; the generator
    uses it to fix its values to whole cents or tenths.
    """
    scale = float(10**digits)
    return F.floor(col * F.lit(scale) + F.lit(0.5)).cast("double") / F.lit(scale)


def duckdb_round_sql(expr: str, digits: int) -> str:
    """DuckDB text that rounds ``expr`` like ``round_half_away``.

    DuckDB's own ``round`` on a double works on the binary value (1.005
    becomes 1.0); going through the decimal text matches Spark's result.
    """
    return (
        f"CASE WHEN isnan({expr}) OR isinf({expr}) THEN {expr} "
        f"ELSE CAST(round(CAST(CAST({expr} AS VARCHAR) AS DECIMAL(38, 12)), {digits}) AS DOUBLE) END"
    )
